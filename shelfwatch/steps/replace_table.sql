SELECT DISTINCT * FROM product_costs
