-- uses: shop_run_log
SELECT run_at, shop_id, stage AS source,
    CASE status WHEN 'finish' THEN 'finished' ELSE 'failed' END AS state, row_count, detail
FROM shop_run_log
WHERE status != 'start'
