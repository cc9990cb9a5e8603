-- The distinct usable shop pages.
SELECT run_at, shop_id, showcase_id, page, try(body -> '$.data.GetShopProduct') AS payload
FROM (SELECT DISTINCT * FROM shop_page_responses)
WHERE json_type(payload) = 'OBJECT'
