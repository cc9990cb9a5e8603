-- uses: sightings
SELECT product_id, date_key, pareto_tag
FROM (
    SELECT DISTINCT product_id, scrape_date AS date_key,
        date_trunc('month', scrape_date)::DATE AS month_year
    FROM sightings
)
LEFT JOIN product_priorities USING (product_id, month_year)
