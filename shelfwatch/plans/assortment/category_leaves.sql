-- uses: top_categories
SELECT run_at,
    leaf ->> 'id' AS category_id,
    top ->> 'identifier' AS main_category,
    branch ->> 'name' AS sub_category,
    leaf ->> 'name' AS child_category,
    leaf ->> 'url' AS url,
    replace(string_split(url, '.com/p/')[-1], '/', '_') AS slug
FROM top_categories,
    unnest(top -> '$.child[*]') AS branches(branch),
    unnest(branch -> '$.child[*]') AS leaves(leaf)
