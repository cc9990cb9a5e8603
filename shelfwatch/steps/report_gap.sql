-- uses: attach_offers
SELECT * EXCLUDE (cents), (200 * (cents - price * 100) + cents) // (2 * cents) / 100 AS perc_cheaper
FROM (SELECT *, (cogs::DECIMAL(38, 2) * 100)::HUGEINT AS cents FROM attach_offers)
WHERE perc_cheaper > 0.03
