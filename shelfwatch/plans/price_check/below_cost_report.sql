-- uses: reported_names as compared_names, name_trigrams, stock_offers_load
WITH reported AS (
    SELECT offers.*, product_name,
        (cogs::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        (200 * (cents - price * 100) + cents) // (2 * cents) AS percent
    FROM stock_offers_load AS offers LEFT JOIN own_products USING (product_id)
    WHERE try_cast(regexp_extract(stock, '^ *\d{1,15} *$') AS BIGINT) > 50 AND percent > 3
)
SELECT reported.* EXCLUDE (cents, percent), percent / 100 AS perc_cheaper,
    CAST(floor(100::DOUBLE * (
        len(list_filter(a.grams, lambda gram: list_contains(b.grams, gram)))
        + len(list_filter(b.grams, lambda gram: list_contains(a.grams, gram)))
    ) / (0.01::DOUBLE + greatest(len(a.grams), len(b.grams))) / 2) AS INTEGER) AS similarity
FROM reported
LEFT JOIN name_trigrams a ON a.name = product_name
LEFT JOIN name_trigrams b ON b.name = reported.name
