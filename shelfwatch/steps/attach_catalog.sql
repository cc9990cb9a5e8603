-- uses: searched_titles
SELECT product_id, keyword, listing_name, brand_name
FROM searched_titles LEFT JOIN own_products USING (product_id)
