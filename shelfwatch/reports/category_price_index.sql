-- uses: sightings
WITH prices AS (
    SELECT category_name, listing_id, scrape_date, min(amount) AS price,
        dense_rank() OVER (PARTITION BY category_name ORDER BY scrape_date) AS number
    FROM sightings
    WHERE listing_id IS NOT NULL AND category_name IS NOT NULL AND amount > 0
    GROUP BY category_name, listing_id, scrape_date
), days AS (
    SELECT today.category_name, today.scrape_date, count(earlier.price) AS paired_listings,
        coalesce(geomean(today.price / earlier.price), 1) AS day_ratio
    FROM prices today
    LEFT JOIN prices earlier ON earlier.category_name = today.category_name
        AND earlier.listing_id = today.listing_id AND earlier.number = today.number - 1
    GROUP BY today.category_name, today.scrape_date
)
SELECT *,
    100 * product(day_ratio) OVER (PARTITION BY category_name ORDER BY scrape_date) AS price_index
FROM days
