-- uses: price_book_names as compared_names, name_trigrams
WITH items AS (
    SELECT DISTINCT competitor_id, product
    FROM shop_price_book_load
    WHERE date = (SELECT max(date) FROM shop_price_book_load)
        AND competitor_id IS NOT NULL AND product IS NOT NULL
), texts AS MATERIALIZED (
    SELECT name, grams, regexp_extract_all(lower(name), '[a-z]+') AS words,
        nullif(regexp_extract(
            lower(name),
            '\b(\d+(?:[.,]\d+)?)[\s\v]?(?:gram|g|ml|litre|liter|l|kilogram|kg|gr|mg|lembar)\b',
            1
        ), '') AS size
    FROM name_trigrams
), qualifying AS (
    SELECT a.name AS product, product_id,
        CAST(floor(100::DOUBLE * (
            len(list_filter(a.grams, lambda gram: list_contains(b.grams, gram)))
            + len(list_filter(b.grams, lambda gram: list_contains(a.grams, gram)))
        ) / (0.01::DOUBLE + greatest(len(a.grams), len(b.grams))) / 2) AS INTEGER) AS score
    FROM own_products
    JOIN texts b ON b.name = product_name
    JOIN (SELECT *, unnest(words) AS word FROM texts) a
        ON a.size = b.size AND a.word = list_filter(b.words, lambda w: length(w) >= 3)[1]
    WHERE source_status = 'SOURCE' AND score > 50
)
SELECT competitor_id, product, first(product_id ORDER BY score DESC, product_id) AS own_product_id,
    max(score) AS similarity, count(DISTINCT product_id) AS qualifying_products
FROM items LEFT JOIN qualifying USING (product)
GROUP BY competitor_id, product
