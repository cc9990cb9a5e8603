-- The lowest positive cost of each product and day.
SELECT product_id, date_key AS scrape_date, min(cogs) AS cogs
FROM product_costs
WHERE cogs > 0
GROUP BY ALL
