-- uses: facets
SELECT run_at, category_id, facet ->> 'title' AS title,
    len(facet -> '$.options[*]')::INTEGER AS options
FROM facets
