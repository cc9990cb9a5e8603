-- uses: shop_page_items
WITH periods AS (
    SELECT shop_id, item ->> 'product_id' AS listing_id,
        item ->> '$.campaign.start_date' AS start_text,
        coalesce(nullif(item ->> '$.campaign.end_date', ''), '9999-12-31') AS end_text,
        try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d') AS DATE) AS first_day,
        try_cast(regexp_extract(end_text, '^\d{4}-\d\d-\d\d') AS DATE) AS last_day
    FROM shop_page_items
)
SELECT shop_id, promo_date, count(DISTINCT listing_id) AS listings,
    count(DISTINCT listing_id) FILTER (first_day = promo_date) AS starting,
    count(DISTINCT listing_id) FILTER (last_day = promo_date) AS ending
FROM periods
JOIN (SELECT DATE '2024-01-01' + range::INTEGER AS promo_date FROM range(31))
    ON promo_date BETWEEN first_day AND last_day
WHERE listing_id IS NOT NULL AND year(first_day) > 0
GROUP BY ALL
