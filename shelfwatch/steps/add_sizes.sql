-- uses: searched_titles
SELECT * EXCLUDE (size),
    nullif(regexp_extract(lower(keyword), size, 1), '') AS own_size,
    nullif(regexp_extract(lower(listing_name), size, 1), '') AS comp_size
FROM (
    SELECT *,
        '\b(\d+(?:[.,]\d+)?)[\s\v]?(?:gram|g|ml|litre|liter|l|kilogram|kg|gr|mg|lembar)\b' AS size
    FROM searched_titles
)
