-- The distinct usable showcase responses.
SELECT run_at, shop_id, try(body -> '$.data.shopShowcasesByShopID') AS payload
FROM (SELECT DISTINCT * FROM showcase_responses)
WHERE json_type(payload) = 'OBJECT'
