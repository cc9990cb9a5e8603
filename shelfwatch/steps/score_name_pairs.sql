-- uses: searched_titles, name_similarity
FROM searched_titles LEFT JOIN name_similarity USING (keyword, listing_name)
