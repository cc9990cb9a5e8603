-- uses: extended_history as history, business_cost_day as cost_days, below_cost_report
SELECT *
FROM below_cost_report
WHERE CAST(make_timestamp(epoch_us(scraped_at)) AS DATE) = '2024-01-15'
