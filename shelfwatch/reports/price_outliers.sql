-- uses: sightings
WITH centred AS (
    SELECT *, median(price::DOUBLE) OVER (PARTITION BY product_id) AS median_price
    FROM (
        SELECT DISTINCT product_id, listing_id, scrape_date, amount AS price
        FROM sightings
        WHERE listing_id IS NOT NULL AND amount IS NOT NULL
    )
)
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY product_id) AS median_deviation,
    if(price < median_price, 'low', 'high') AS direction
FROM centred
QUALIFY median_deviation > 0 AND abs(price - median_price) > 5 * median_deviation
