-- uses: matched_daily_prices, daily_costs
SELECT shop_id, count(*) AS sightings, count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (undercuts) AS undercut_products,
    avg(undercuts::INTEGER) AS undercut_share,
    median(unit_price / cogs) AS median_ratio,
    rank() OVER (ORDER BY undercut_products DESC) AS shop_rank
FROM (
    SELECT *, price < cogs::DECIMAL(38, 2) * pack_count AS undercuts
    FROM matched_daily_prices JOIN daily_costs USING (product_id, scrape_date)
    WHERE shop_id IS NOT NULL
)
GROUP BY shop_id
