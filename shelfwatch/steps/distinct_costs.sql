SELECT DISTINCT product_id, date_key, cogs FROM product_costs
