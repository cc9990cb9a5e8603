-- uses: category_leaves, brand_options
SELECT * EXCLUDE (url) FROM category_leaves JOIN brand_options USING (run_at, category_id)
