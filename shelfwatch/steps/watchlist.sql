FROM own_products
WHERE product_id IN (SELECT product_id FROM product_priorities WHERE month_year = '2024-01-01')
