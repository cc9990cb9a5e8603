-- uses: candidates_backfill, detail_offers
SELECT name, price, stock, product_id, city, pareto_tag, cogs, url, run_at AS scraped_at
FROM (
    SELECT DISTINCT url, scrape_date, product_id, city, pareto_tag, cogs
    FROM candidates_backfill
    WHERE perc_cheaper > 0.10 AND similarity > 50
)
JOIN detail_offers USING (url)
WHERE CAST(make_timestamp(epoch_us(run_at)) AS DATE) = scrape_date
