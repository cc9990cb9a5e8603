-- uses: shop_page_payloads
WITH pages AS (
    SELECT run_at, shop_id, showcase_id, page, len(payload -> '$.data[*]') AS listings,
        min(page) FILTER ((payload ->> '$.links.next') = '')
            OVER (PARTITION BY run_at, shop_id, showcase_id) AS last_page
    FROM (SELECT DISTINCT run_at, shop_id, showcase_id FROM shop_page_responses)
    LEFT JOIN (FROM shop_page_payloads WHERE page >= 1) USING (run_at, shop_id, showcase_id)
)
SELECT run_at, shop_id, showcase_id,
    CASE
        WHEN last_page IS NULL THEN 'no_last_page'
        WHEN count(*) FILTER (page <= last_page) < last_page THEN 'gap'
        ELSE 'complete'
    END AS status,
    count(page) AS pages_present,
    last_page,
    if(status = 'complete', count(*) FILTER (page - 1 <= last_page), 0) AS pages_kept,
    if(status = 'complete', sum(listings) FILTER (page - 1 <= last_page), 0)::BIGINT
        AS listings_kept
FROM pages
GROUP BY run_at, shop_id, showcase_id, last_page
