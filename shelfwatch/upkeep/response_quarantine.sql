WITH landed(source_table, run_at, request_key, body, root) AS (
    SELECT 'search_responses', run_at, [product_id::VARCHAR, keyword], body,
        '$.data.ace_search_product_v4.data'
    FROM search_responses
    UNION ALL
    SELECT 'detail_responses', run_at, [url], body, '$.data.pdpGetLayout' FROM detail_responses
    UNION ALL
    SELECT 'tree_responses', run_at, [''], body, '$.data.CategoryAllList' FROM tree_responses
    UNION ALL
    SELECT 'facet_responses', run_at, [category_id], body, '$.data.dynamicAttribute.data'
    FROM facet_responses
    UNION ALL
    SELECT 'category_responses', run_at, [category_id, brand_value], body, '$.data.CategoryProducts'
    FROM category_responses
    UNION ALL
    SELECT 'showcase_responses', run_at, [shop_id], body, '$.data.shopShowcasesByShopID'
    FROM showcase_responses
    UNION ALL
    SELECT 'shop_page_responses', run_at, [shop_id, showcase_id, page::VARCHAR], body,
        '$.data.GetShopProduct'
    FROM shop_page_responses
)
SELECT source_table, run_at, array_to_string(request_key, '|') AS request_key,
    CASE
        WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_array_length(body, '$.errors') > 0 THEN 'service_error'
        ELSE 'no_data'
    END AS reason,
    coalesce(strlen(body), 0) AS body_bytes,
    copies
FROM (SELECT *, count(*) AS copies FROM landed GROUP BY ALL)
WHERE try(json_type(body, root)) IS DISTINCT FROM 'OBJECT'
