-- uses: category_page_listings
WITH comparisons AS (
    SELECT category_id, brand_value, run_at,
        lag(run_at) OVER (PARTITION BY category_id, brand_value ORDER BY run_at) AS previous_run_at
    FROM category_payloads
    QUALIFY previous_run_at IS NOT NULL
), held AS (
    SELECT category_id, brand_value, run_at, listing_id, min(price_int), true
    FROM category_page_listings
    WHERE listing_id IS NOT NULL
    GROUP BY category_id, brand_value, run_at, listing_id
)
SELECT category_id, brand_value, run_at, listing_id, previous_run_at,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'repriced' END
        AS change_type,
    old_price, new_price
FROM (
    FROM comparisons
    NATURAL JOIN held h(category_id, brand_value, run_at, listing_id, new_price, in_new)
) FULL JOIN (
    FROM comparisons
    NATURAL JOIN held h(category_id, brand_value, previous_run_at, listing_id, old_price, in_old)
) USING (category_id, brand_value, run_at, previous_run_at, listing_id)
WHERE in_old IS NULL OR in_new IS NULL OR old_price <> new_price
