-- uses: candidates_backfill
SELECT grouping(week_start, pareto_tag, city)::INTEGER AS total_level, week_start, pareto_tag, city,
    count(*) AS candidates, count(DISTINCT product_id) AS products, count(DISTINCT url) AS urls,
    avg(perc_cheaper) AS mean_gap, max(perc_cheaper) AS largest_gap
FROM (
    SELECT DISTINCT *, date_trunc('week', scrape_date)::DATE AS week_start FROM candidates_backfill
)
GROUP BY CUBE (week_start, pareto_tag, city)
HAVING count(*) > 0
