SELECT word, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (
    SELECT unnest(list_distinct(regexp_extract_all(lower(listing_name), '[a-z]+'))) AS word,
        regexp_extract_all(lower(keyword), '[a-z]+') AS searched
    FROM listing_history
)
WHERE NOT list_contains(searched, word)
GROUP BY word
QUALIFY occurrences * 200 >= total_words
