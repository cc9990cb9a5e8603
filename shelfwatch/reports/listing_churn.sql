-- uses: sightings
WITH seen AS (
    SELECT *, lag(number) OVER listing AS before, lead(number) OVER listing AS after
    FROM (
        SELECT DISTINCT listing_id, scrape_date, dense_rank() OVER (ORDER BY scrape_date) AS number
        FROM sightings
        WHERE listing_id IS NOT NULL
    )
    WINDOW listing AS (PARTITION BY listing_id ORDER BY number)
)
SELECT scrape_date, count(*) AS active_listings,
    count(*) FILTER (before IS NULL) AS new_listings,
    count(*) FILTER (before < number - 1) AS returned_listings,
    lag(count(*) FILTER (after IS DISTINCT FROM number + 1), 1, 0) OVER (ORDER BY scrape_date)
        AS gone_listings
FROM seen
GROUP BY scrape_date
