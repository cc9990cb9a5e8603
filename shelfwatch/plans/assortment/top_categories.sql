-- The top nodes of the distinct usable tree responses.
SELECT run_at, unnest(try(body -> '$.data.CategoryAllList.categories[*]')) AS top
FROM (SELECT DISTINCT * FROM tree_responses)
