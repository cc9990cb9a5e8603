SELECT *, trim(regexp_replace(lower(product_name), '[^a-z0-9 ]', '', 'g')) AS keyword
FROM own_products
