-- uses: top_categories
SELECT run_at, top ->> 'identifier' AS identifier, len(top -> '$.child[*]')::INTEGER AS branches
FROM top_categories
