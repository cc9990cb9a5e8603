-- uses: shop_page_chains
SELECT run_at, shop_id, showcase_id, page
FROM shop_page_payloads JOIN shop_page_chains USING (run_at, shop_id, showcase_id)
WHERE status = 'complete' AND page - 1 BETWEEN 0 AND last_page
