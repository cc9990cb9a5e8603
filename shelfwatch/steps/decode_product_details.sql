-- uses: detail_payloads
SELECT run_at, url, component ->> 'name' AS name,
    CASE
        WHEN json_type(component, '$.data') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(component, '$.data[*]'))
        THEN len(component -> '$.data[*]')::INTEGER
    END AS entries
FROM detail_payloads, unnest(payload -> '$.components[*]') AS components(component)
