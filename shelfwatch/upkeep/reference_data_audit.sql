WITH records(table_name, product_id, period, content, is_invalid) AS (
    SELECT 'own_products', product_id, NULL::DATE, to_json(own_products)::VARCHAR,
        product_name IS NULL OR source_status IS NULL OR l1_category_name IS NULL
    FROM own_products
    UNION ALL
    SELECT 'product_priorities', product_id, month_year, to_json(product_priorities)::VARCHAR,
        pareto_tag IS NULL OR day(month_year) <> 1
    FROM product_priorities
    UNION ALL
    SELECT 'product_costs', product_id, date_key, to_json(product_costs)::VARCHAR,
        coalesce(cogs, 0) <= 0
    FROM product_costs
)
SELECT table_name, count(content) AS row_count,
    count(content) - count(DISTINCT content) AS repeated_rows,
    count(DISTINCT (product_id, period)) FILTER (versions > 1) AS conflicting_keys,
    count(content) FILTER (product_id NOT IN (SELECT product_id FROM own_products)) AS orphan_rows,
    count(content) FILTER (is_invalid) AS invalid_rows
FROM (VALUES ('own_products'), ('product_priorities'), ('product_costs')) AS names(table_name)
LEFT JOIN (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY table_name, product_id, period) AS versions
    FROM records
) USING (table_name)
GROUP BY table_name
