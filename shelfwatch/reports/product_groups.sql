-- uses: name_similarity
WITH RECURSIVE ties AS (
    SELECT DISTINCT product_id, listing_id
    FROM listing_history JOIN name_similarity USING (keyword, listing_name)
    WHERE listing_id IS NOT NULL AND similarity > 30
), links AS (
    SELECT DISTINCT a.product_id, b.product_id AS linked FROM ties a JOIN ties b USING (listing_id)
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM listing_history
    UNION
    SELECT linked, origin FROM reached JOIN links USING (product_id)
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id
)
FROM members JOIN (
    SELECT group_id, count(DISTINCT product_id) AS group_products,
        count(DISTINCT listing_id) AS group_listings
    FROM members LEFT JOIN ties USING (product_id)
    GROUP BY group_id
) USING (group_id)
