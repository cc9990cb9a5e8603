-- uses: category_leaves
WITH leaves AS (
    SELECT run_at, category_id, dense_rank() OVER (ORDER BY run_at) AS number,
        min(child_category) AS name,
        list_sort(list(DISTINCT to_json([main_category, sub_category])::VARCHAR)) AS parents
    FROM category_leaves
    WHERE category_id IS NOT NULL
    GROUP BY run_at, category_id
)
SELECT runs.run_at, category_id,
    CASE
        WHEN earlier.parents IS NULL THEN 'added'
        WHEN later.parents IS NULL THEN 'removed'
        WHEN earlier.parents <> later.parents THEN 'moved'
        WHEN earlier.name IS DISTINCT FROM later.name THEN 'renamed'
    END AS change_type,
    earlier.name AS old_name, later.name AS new_name
FROM leaves later
FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM leaves) earlier USING (number, category_id)
JOIN (SELECT DISTINCT number, run_at FROM leaves WHERE number > 1) runs USING (number)
WHERE change_type IS NOT NULL
