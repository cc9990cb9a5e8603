-- uses: category_brand_worklist, category_page_listings
SELECT run_at AS scraped_at, * EXCLUDE (run_at, slug, brand_value)
FROM category_brand_worklist JOIN category_page_listings USING (run_at, category_id, brand_value)
WHERE price_int + count_review + discount_percentage IS NOT NULL
