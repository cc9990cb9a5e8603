FROM product_costs WHERE date_key = '2024-01-15'
