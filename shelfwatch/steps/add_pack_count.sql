-- uses: searched_titles, listing_size_and_pack
SELECT product_id, keyword, listing_name, if(listing_name IS NULL, 1, pack_count) AS pack_count
FROM searched_titles LEFT JOIN listing_size_and_pack USING (keyword, listing_name)
