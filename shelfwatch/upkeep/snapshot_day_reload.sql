-- uses: sightings
WITH reloaded AS (
    FROM sightings WHERE scrape_date < (SELECT max(scrape_date) FROM sightings)
    UNION ALL
    SELECT DISTINCT *
    FROM sightings
    WHERE scrape_date = (SELECT max(scrape_date) FROM sightings)
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY product_id)
)
SELECT scrape_date, count(*) AS row_count, count(DISTINCT product_id) AS products,
    count(DISTINCT scraped_at) AS runs, count(DISTINCT listing_id) AS listings
FROM reloaded
GROUP BY scrape_date
