-- uses: candidates_backfill
WITH days AS (
    SELECT DISTINCT scrape_date, dense_rank() OVER (ORDER BY scrape_date DESC) AS age FROM sightings
), prices AS (
    SELECT product_id, url,
        min(comp_price) FILTER (age = 2) AS old_price,
        min(comp_price) FILTER (age = 1) AS new_price
    FROM candidates_backfill JOIN days USING (scrape_date)
    WHERE url IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, url,
    CASE
        WHEN old_price IS NULL THEN 'new'
        WHEN new_price IS NULL THEN 'gone'
        WHEN new_price < old_price THEN 'cheaper'
        ELSE 'dearer'
    END AS change_type,
    old_price, new_price
FROM prices
WHERE old_price IS DISTINCT FROM new_price
