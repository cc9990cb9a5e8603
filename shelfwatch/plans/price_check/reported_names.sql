-- The names that the report compares: those of matching, and the offers' names.
-- uses: history, detail_offers
SELECT product_name AS name FROM own_products
UNION
SELECT unnest([keyword, listing_name]) FROM history
UNION
SELECT name FROM detail_offers
