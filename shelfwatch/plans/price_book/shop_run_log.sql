-- uses: shop_price_rows, response_quarantine
WITH outcomes AS (
    SELECT run_at, shop_id, source AS stage, payload IS NOT NULL AS answered, reason,
        coalesce(written, 0) AS written
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT run_at) FROM showcase_responses)) AS run_at
        FROM tracked_shops
    )
    LEFT JOIN showcase_payloads USING (run_at, shop_id)
    LEFT JOIN (
        SELECT date AS run_at, shop_id, count(*) AS written FROM shop_price_rows GROUP BY ALL
    ) USING (run_at, shop_id)
    LEFT JOIN (
        SELECT run_at, request_key AS shop_id, reason
        FROM response_quarantine
        WHERE source_table = 'showcase_responses'
    ) USING (run_at, shop_id)
)
SELECT run_at, shop_id, 'start' AS status, stage, NULL::BIGINT AS row_count, '' AS detail
FROM outcomes
UNION ALL
SELECT run_at, shop_id, 'finish', stage, written, written::VARCHAR FROM outcomes WHERE answered
UNION ALL
SELECT run_at, shop_id, 'error', stage, NULL, 'showcase response: ' || coalesce(reason, 'missing')
FROM outcomes
WHERE NOT answered
