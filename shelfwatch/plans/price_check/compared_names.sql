-- The names that `name_trigrams` prepares: ours, and the titles in the history.
-- uses: history
SELECT product_name AS name FROM own_products
UNION
SELECT unnest([keyword, listing_name]) FROM history
