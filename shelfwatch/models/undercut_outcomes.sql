-- The products that the forecast scores, with what really happened to them.
-- uses: candidates_backfill
WITH days AS (
    SELECT product_id, scrape_date = (SELECT max(scrape_date) FROM sightings) AS is_target,
        (product_id, scrape_date) IN (
            SELECT product_id, scrape_date
            FROM candidates_backfill
            WHERE perc_cheaper > 0.10 AND similarity > 50
        ) AS is_undercut
    FROM (SELECT DISTINCT product_id, scrape_date FROM sightings)
)
SELECT product_id, count(*) FILTER (is_undercut AND NOT is_target) AS undercut_days,
    bool_or(is_undercut AND is_target) AS undercut
FROM days
GROUP BY product_id
HAVING NOT bool_and(is_target)
