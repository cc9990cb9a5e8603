-- Every history row with the results of the name tests.
-- uses: sightings, name_similarity, listing_size_and_pack, keyword_brands
SELECT *,
    EXISTS (
        FROM keyword_brands b
        WHERE b.product_id = s.product_id AND b.keyword = s.keyword
            AND contains(lower(s.listing_name), b.brand_name)
    ) AS has_brand
FROM sightings s
LEFT JOIN name_similarity USING (keyword, listing_name)
LEFT JOIN listing_size_and_pack USING (keyword, listing_name)
