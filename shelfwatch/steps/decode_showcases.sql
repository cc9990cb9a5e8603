-- uses: showcase_payloads
SELECT run_at, shop_id, shelf ->> 'id' AS showcase_id, shelf ->> 'title' AS title,
    (shelf ->> 'type')::INTEGER AS type
FROM showcase_payloads LEFT JOIN unnest(payload -> '$.result[*]') AS shelves(shelf) ON true
