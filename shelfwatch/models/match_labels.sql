-- The pairs that the match model scores, with their majority verdict.
SELECT product_id, listing_id,
    CASE WHEN avg(same_product::INTEGER) <> 0.5 THEN avg(same_product::INTEGER) > 0.5 END AS label,
    product_id % 5 = 0 AS held_out
FROM listing_history
WHERE listing_id IS NOT NULL
GROUP BY product_id, listing_id
