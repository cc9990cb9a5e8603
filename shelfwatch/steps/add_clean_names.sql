-- uses: searched_titles
SELECT *,
    regexp_replace(lower(keyword), '[^a-z ]', '', 'g') AS keyword_clean,
    regexp_replace(lower(listing_name), '[^a-z ]', '', 'g') AS listing_name_clean
FROM searched_titles
