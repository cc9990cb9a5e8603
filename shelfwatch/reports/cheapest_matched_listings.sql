-- uses: matched_daily_prices
SELECT product_id,
    (row_number() OVER (product ORDER BY unit_price, listing_id))::INTEGER AS price_rank,
    shop_id, listing_id, unit_price,
    count(*) OVER product AS shops,
    unit_price / min(unit_price) OVER product AS price_ratio
FROM (
    FROM matched_daily_prices
    WHERE shop_id IS NOT NULL AND scrape_date = (SELECT max(scrape_date) FROM sightings)
    QUALIFY row_number() OVER (PARTITION BY product_id, shop_id ORDER BY unit_price, listing_id) = 1
)
WINDOW product AS (PARTITION BY product_id)
QUALIFY price_rank <= 3
