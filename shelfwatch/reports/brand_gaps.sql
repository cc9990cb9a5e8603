-- uses: category_assortment_load
WITH latest AS (
    SELECT * REPLACE (trim(lower(brand), ' ') AS brand)
    FROM category_assortment_load
    WHERE scraped_at = (SELECT max(scraped_at) FROM category_assortment_load)
        AND listing_id IS NOT NULL
), ours AS (
    SELECT trim(lower(brand_name), ' ') AS brand, source_status
    FROM own_products
    WHERE brand_name IS NOT NULL
)
SELECT brand, count(DISTINCT listing_id) AS listings, count(DISTINCT shop_id) AS shops,
    count(DISTINCT category_id) AS leaves,
    (sum(count_review) FILTER (place = 1))::BIGINT AS reviews,
    min(price_int) AS lowest_price, brand IN (SELECT brand FROM ours) AS in_catalog
FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, listing_id ORDER BY count_review DESC) AS place
    FROM latest
)
WHERE brand <> '' AND brand NOT IN (SELECT brand FROM ours WHERE source_status = 'SOURCE')
GROUP BY brand
