-- uses: price_check_daily
WITH stored AS (
    SELECT 'listings' AS table_name, product_id, url FROM history
    UNION ALL
    SELECT 'candidates', product_id, url FROM match_candidates
    UNION ALL
    SELECT 'stock_offers', product_id, url
    FROM stock_offers_load
    WHERE CAST(make_timestamp(epoch_us(scraped_at)) AS DATE) = '2024-01-15'
    UNION ALL
    SELECT 'report', product_id, url FROM price_check_daily
)
SELECT table_name, count(product_id) AS row_count, count(DISTINCT product_id) AS products,
    count(DISTINCT url) AS urls
FROM (VALUES ('listings'), ('candidates'), ('stock_offers'), ('report')) AS names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
