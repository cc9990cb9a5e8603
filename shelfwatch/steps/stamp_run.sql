SELECT product_id, keyword, run_at AS scraped_at,
    CAST(make_timestamp(epoch_us(run_at)) AS DATE) AS scrape_date
FROM search_responses
