-- Each product and keyword with each distinct title that it found, a missing one included.
SELECT DISTINCT product_id, keyword, listing_name FROM listing_history
