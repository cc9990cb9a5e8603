-- uses: decode_shop_pages, showcase_worklist
SELECT decode_shop_pages.*, title AS category, source
FROM decode_shop_pages JOIN showcase_worklist USING (run_at, shop_id, showcase_id)
