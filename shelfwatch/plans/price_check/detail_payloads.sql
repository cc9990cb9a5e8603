-- The distinct usable detail responses.
SELECT run_at, url, try(body -> '$.data.pdpGetLayout') AS payload
FROM (SELECT DISTINCT * FROM detail_responses)
WHERE json_type(payload) = 'OBJECT'
