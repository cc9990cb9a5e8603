-- uses: attach_catalog
WITH choices AS (
    SELECT *, string_split(lower(keyword), ' ') AS pieces,
        CASE
            WHEN contains(lower(keyword), lower(brand_name)) THEN 1
            WHEN length(pieces[1]) >= 3 THEN 2
            ELSE 3
        END AS choice
    FROM attach_catalog
)
SELECT product_id, keyword, listing_name,
    [lower(brand_name), pieces[1], pieces[2]][choice] AS brand_name,
    ['catalog', 'first_word', 'second_word'][choice] AS origin
FROM choices
