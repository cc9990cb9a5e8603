-- uses: extended_history as history, business_cost_day as cost_days
-- uses: detail_worklist, detail_offers
WITH answers AS (
    SELECT DISTINCT run_at, url
    FROM detail_responses
    WHERE CAST(make_timestamp(epoch_us(run_at)) AS DATE) = '2024-01-15'
)
SELECT detail_worklist.*, coalesce(answered, 0) AS responses,
    CASE
        WHEN url IN (SELECT url FROM answers SEMI JOIN detail_offers USING (run_at, url))
            THEN 'offers'
        WHEN url IN (SELECT url FROM answers SEMI JOIN detail_payloads USING (run_at, url))
            THEN 'no_offers'
        WHEN answered > 0 THEN 'unusable'
        ELSE 'missing'
    END AS outcome,
    url NOT IN (SELECT url FROM answers SEMI JOIN detail_payloads USING (run_at, url)) AS is_due
FROM detail_worklist
LEFT JOIN (SELECT url, count(*) AS answered FROM answers GROUP BY url) USING (url)
