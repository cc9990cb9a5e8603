-- uses: matched_daily_prices, daily_costs
SELECT product_id, scrape_date, count(*) AS listings,
    min(unit_price) AS lowest_price,
    quantile_cont(unit_price, 0.25) AS lower_quartile,
    quantile_cont(unit_price, 0.5) AS median_price,
    quantile_cont(unit_price, 0.75) AS upper_quartile,
    cogs,
    cogs / median_price AS cost_ratio,
    sum((price < cogs::DECIMAL(38, 2) * pack_count)::INTEGER)::BIGINT AS below_cost
FROM matched_daily_prices LEFT JOIN daily_costs USING (product_id, scrape_date)
GROUP BY product_id, scrape_date, cogs
