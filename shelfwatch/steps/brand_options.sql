-- uses: facets
SELECT run_at, category_id, choice ->> 'name' AS brand, choice ->> 'value' AS brand_value
FROM facets, unnest(facet -> '$.options[*]') AS choices(choice)
WHERE (facet ->> 'title') = 'Merek'
