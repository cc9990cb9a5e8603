-- The listings that the price model scores, with their latest price.
-- uses: category_page_listings
SELECT listing_id, first(price_int ORDER BY run_at DESC, price_int) AS price,
    listing_id[-1] IN ('0', '5') AS held_out
FROM category_page_listings
WHERE listing_id IS NOT NULL AND price_int > 0
GROUP BY listing_id
