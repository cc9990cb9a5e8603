-- uses: matched_daily_prices, daily_costs
SELECT scrape_date, product_id, listing_id, price, pack_count, cogs,
    (cogs - unit_price) / cogs AS perc_cheaper
FROM matched_daily_prices JOIN daily_costs USING (product_id, scrape_date)
WHERE city IN (SELECT city FROM sightings WHERE is_nearby)
    AND pack_count > 1 AND price >= cogs AND price < cogs::DECIMAL(38, 2) * pack_count
