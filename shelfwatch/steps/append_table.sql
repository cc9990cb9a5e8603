FROM product_costs
