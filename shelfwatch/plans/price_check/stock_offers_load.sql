-- uses: shortlist, detail_worklist, detail_offers
SELECT DISTINCT name, price, stock, product_id, city, pareto_tag, cogs, url, run_at AS scraped_at
FROM shortlist JOIN detail_worklist USING (url) JOIN detail_offers USING (url)
WHERE CAST(make_timestamp(epoch_us(run_at)) AS DATE) = scrape_date AND price IS NOT NULL
