-- uses: sightings, daily_costs
SELECT s.product_id, s.scrape_date, c.scrape_date AS cost_date, cogs,
    (s.scrape_date - c.scrape_date)::INTEGER AS age_days,
    count(DISTINCT listing_id) FILTER (amount > 0 AND amount < cogs) AS cheap_listings
FROM sightings s
ASOF LEFT JOIN daily_costs c ON s.product_id = c.product_id AND s.scrape_date >= c.scrape_date
GROUP BY ALL
