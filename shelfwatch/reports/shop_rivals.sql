WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id) AS size
    FROM (SELECT DISTINCT shop_id, product_id FROM listing_history WHERE shop_id IS NOT NULL)
), rivals AS (
    SELECT a.shop_id, b.shop_id AS rival_id, count(*) AS shared_products,
        count(*) / (a.size + b.size - count(*)) AS overlap
    FROM ranges a JOIN ranges b ON a.product_id = b.product_id AND a.shop_id <> b.shop_id
    GROUP BY a.shop_id, b.shop_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT shop_id,
    (row_number() OVER (
        PARTITION BY shop_id ORDER BY overlap DESC, shared_products DESC, rival_id
    ))::INTEGER AS rival_rank,
    rival_id, shared_products, overlap
FROM rivals
QUALIFY rival_rank <= 5
