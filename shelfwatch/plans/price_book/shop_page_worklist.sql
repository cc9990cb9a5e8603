-- uses: showcase_worklist, shop_page_chains
WITH due AS (
    SELECT run_at, shop_id, showcase_id, 1 AS page FROM showcase_worklist
    UNION
    SELECT run_at, shop_id, showcase_id, page + 1
    FROM shop_page_payloads SEMI JOIN showcase_worklist USING (run_at, shop_id, showcase_id)
    WHERE page >= 1
    EXCEPT
    SELECT run_at, shop_id, showcase_id, page FROM shop_page_payloads
)
SELECT due.*
FROM due LEFT JOIN shop_page_chains USING (run_at, shop_id, showcase_id)
WHERE showcase_id IS NOT NULL AND (last_page IS NULL OR page < last_page)
