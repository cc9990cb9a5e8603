-- Nearby listings of every day with each distinct cost that they undercut.
-- uses: sightings, cost_days
SELECT product_id, keyword, listing_name, amount AS comp_price, cogs, url, city, scrape_date,
    scraped_at, date_key
FROM sightings
JOIN cost_days USING (scrape_date)
JOIN (SELECT DISTINCT * FROM product_costs) USING (product_id, date_key)
WHERE is_nearby AND round(cogs) > amount
