-- uses: sightings
WITH observed AS (
    SELECT listing_id, scraped_at, min(amount) AS price,
        row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY listing_id, min(amount) ORDER BY scraped_at)
            AS stretch
    FROM sightings
    WHERE listing_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY listing_id, scraped_at
)
SELECT listing_id, min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER listing AS valid_to,
    price, lag(price) OVER listing AS previous_price, count(*) AS observations
FROM observed
GROUP BY listing_id, price, stretch
WINDOW listing AS (PARTITION BY listing_id ORDER BY min(scraped_at))
