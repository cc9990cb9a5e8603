-- uses: history, name_trigrams
SELECT keyword, listing_name,
    CAST(floor(100::DOUBLE * (
        len(list_filter(a.grams, lambda gram: list_contains(b.grams, gram)))
        + len(list_filter(b.grams, lambda gram: list_contains(a.grams, gram)))
    ) / (0.01::DOUBLE + greatest(len(a.grams), len(b.grams))) / 2) AS INTEGER) AS similarity
FROM (SELECT DISTINCT keyword, listing_name FROM history)
JOIN name_trigrams a ON a.name = keyword
JOIN name_trigrams b ON b.name = listing_name
