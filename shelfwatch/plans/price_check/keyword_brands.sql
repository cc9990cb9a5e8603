-- uses: history
WITH choices AS (
    SELECT product_id, keyword,
        lower(brand_name) AS brand,
        string_split(lower(keyword), ' ') AS pieces,
        CASE
            WHEN contains(lower(keyword), brand) THEN 'catalog'
            WHEN length(pieces[1]) >= 3 THEN 'first_word'
            ELSE 'second_word'
        END AS origin
    FROM (SELECT DISTINCT product_id, keyword FROM history)
    LEFT JOIN own_products USING (product_id)
)
SELECT DISTINCT product_id, keyword,
    CASE origin WHEN 'catalog' THEN brand WHEN 'first_word' THEN pieces[1] ELSE pieces[2] END
        AS brand_name,
    origin
FROM choices
