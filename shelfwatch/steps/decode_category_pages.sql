-- uses: category_page_listings
SELECT run_at, category_id, brand_value, listing_id, url, name, price FROM category_page_listings
