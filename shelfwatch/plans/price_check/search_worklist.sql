-- uses: eligible_products, watchlist
SELECT product_id, trim(regexp_replace(lower(product_name), '[^a-z0-9 ]', '', 'g')) AS keyword
FROM eligible_products SEMI JOIN watchlist USING (product_id)
