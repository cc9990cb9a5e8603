-- uses: showcase_payloads
WITH own AS (
    SELECT DISTINCT run_at, shop_id, shelf ->> 'id' AS showcase_id, shelf ->> 'title' AS title
    FROM showcase_payloads, unnest(payload -> '$.result[*]') AS shelves(shelf)
    WHERE (shelf ->> 'type') = '1'
)
SELECT *, false AS is_fallback FROM own
UNION ALL
SELECT run_at, shop_id, 'etalase', NULL, true
FROM showcase_payloads ANTI JOIN own USING (run_at, shop_id)
