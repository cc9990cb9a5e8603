-- The products that may be searched under the wider rules.
-- uses: eligible_products as usual_products
FROM usual_products WHERE l1_category_name <> 'Hewan Peliharaan'
