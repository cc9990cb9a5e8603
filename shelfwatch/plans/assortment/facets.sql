-- The facets of the distinct usable facet responses.
SELECT run_at, category_id, unnest(try(body -> '$.data.dynamicAttribute.data.filter[*]')) AS facet
FROM (SELECT DISTINCT * FROM facet_responses)
