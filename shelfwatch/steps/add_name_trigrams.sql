-- uses: name_trigrams
SELECT name AS listing_name, array_to_string(grams, ' ') AS trigrams
FROM name_trigrams
WHERE name IN (SELECT listing_name FROM listing_history)
