-- uses: sightings, category_page_listings, shop_listing_prices
WITH seen(listing_id, source, trust, name, price, seen_at) AS (
    SELECT competitor_id, 'shop', 1, product, sale_price, run_at FROM shop_listing_prices
    UNION ALL
    SELECT listing_id, 'category', 2, name,
        try_cast(regexp_extract(digits, '^ *\d{1,15} *$') AS BIGINT), run_at
    FROM (
        SELECT *, replace(replace(price, 'Rp', ''), '.', '') AS digits FROM category_page_listings
    )
    UNION ALL
    SELECT listing_id, 'search', 3, listing_name, amount, scraped_at FROM sightings
)
SELECT listing_id, source, name, price, min(seen_at) OVER listing AS first_seen,
    seen_at AS last_seen, (count(DISTINCT source) OVER listing)::INTEGER AS sources
FROM seen
WHERE listing_id IS NOT NULL AND price IS NOT NULL
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (listing ORDER BY seen_at DESC, trust, price, name NULLS LAST) = 1
