-- uses: candidates_backfill
WITH days AS (
    SELECT DISTINCT scrape_date, dense_rank() OVER (ORDER BY scrape_date) AS number FROM sightings
)
SELECT product_id, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
    count(DISTINCT scrape_date) AS snapshot_days, max(perc_cheaper) AS largest_gap,
    count(DISTINCT url) AS urls, last_date = (SELECT max(scrape_date) FROM days) AS is_open
FROM (
    SELECT *, number - dense_rank() OVER (PARTITION BY product_id ORDER BY number) AS stretch
    FROM candidates_backfill JOIN days USING (scrape_date)
    WHERE perc_cheaper > 0.10 AND similarity > 50
)
GROUP BY product_id, stretch
