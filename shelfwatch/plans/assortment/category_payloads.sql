-- The distinct usable category pages.
SELECT run_at, category_id, brand_value, try(body -> '$.data.CategoryProducts') AS payload
FROM (SELECT DISTINCT * FROM category_responses)
WHERE json_type(payload) = 'OBJECT'
