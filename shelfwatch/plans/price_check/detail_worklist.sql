-- uses: shortlist
SELECT url, pieces[-2] AS shop_domain, parts[1] AS product_key, parts[2] AS ext_param, candidates
FROM (
    SELECT url, count(*) AS candidates,
        string_split(url, '/') AS pieces,
        string_split(pieces[-1], '?') AS parts
    FROM shortlist
    GROUP BY url
)
WHERE len(pieces) > 1 AND len(parts) > 1
