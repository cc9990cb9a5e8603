-- The trigrams that stand for each name in a comparison.
-- uses: compared_names
WITH essences AS MATERIALIZED (
    SELECT name,
        list_filter(
            string_split(regexp_replace(lower(name), '[^a-z ]', '', 'g'), ' '),
            lambda word: word NOT IN ('g', 'kg', 'ml', 'l', 'gr', 'nuvako', 'goods', 'daun',
                'murah', 'promo', 'diskon', 'termurah')
        ) AS words,
        list_position(list_transform(words, lambda word: word IN (
            'segari', 'sayurbox', 'happyfresh', 'alfamart', 'indomaret'
        )), true) AS retailer,
        array_to_string(
            list_transform(words, lambda word, i: if(i = retailer, upper(word[1:2]), word)), ''
        ) AS letters
    FROM compared_names
)
SELECT name, list_transform(range(1, length(letters) - 1), lambda i: letters[i:i + 2]) AS grams
FROM essences
