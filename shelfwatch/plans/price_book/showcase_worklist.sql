-- uses: select_showcases
SELECT run_at, shop_id, source, showcase_id, title, is_fallback
FROM select_showcases JOIN tracked_shops USING (shop_id)
