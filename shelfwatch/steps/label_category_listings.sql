-- uses: decode_category_pages, category_brand_worklist
SELECT * EXCLUDE (slug)
FROM decode_category_pages JOIN category_brand_worklist USING (run_at, category_id, brand_value)
