-- uses: search_worklist, search_payloads
WITH answered AS (
    SELECT product_id, keyword, count(*) AS answers,
        min(CASE
            WHEN len(payload -> '$.products[*]') > 0 THEN 1
            WHEN len(payload -> '$.related.otherRelated[*].product[*]') > 0 THEN 2
            WHEN payload IS NOT NULL THEN 3
            ELSE 4
        END) AS best
    FROM (SELECT DISTINCT run_at, product_id, keyword FROM search_responses)
    LEFT JOIN search_payloads USING (run_at, product_id, keyword)
    WHERE CAST(make_timestamp(epoch_us(run_at)) AS DATE) = '2024-01-15'
    GROUP BY ALL
)
SELECT product_id, keyword, listed IS TRUE AS planned, coalesce(answers, 0) AS responses,
    coalesce(['found', 'suggested', 'empty', 'unusable'][best], 'missing') AS outcome,
    planned AND outcome IN ('unusable', 'missing') AS retry
FROM (SELECT DISTINCT *, true AS listed FROM search_worklist)
FULL JOIN answered USING (product_id, keyword)
