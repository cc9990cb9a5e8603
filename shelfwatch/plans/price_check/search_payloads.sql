-- The distinct usable search responses.
SELECT run_at, product_id, keyword, try(body -> '$.data.ace_search_product_v4.data') AS payload
FROM (SELECT DISTINCT * FROM search_responses)
WHERE json_type(payload) = 'OBJECT'
