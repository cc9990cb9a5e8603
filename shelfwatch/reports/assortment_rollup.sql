-- uses: category_assortment_load
WITH listed AS (
    FROM category_assortment_load WHERE listing_id IS NOT NULL
), lowest AS (
    SELECT scraped_at, main_category, sub_category, child_category,
        3 - bit_count(grouping(main_category, sub_category, child_category))::INTEGER AS depth,
        min(price_int) AS price, list(lower(brand)) AS brands, list(shop_id) AS shops
    FROM listed
    GROUP BY scraped_at, listing_id, ROLLUP (main_category, sub_category, child_category)
)
SELECT scraped_at, depth, main_category, sub_category, child_category, count(*) AS listings,
    list_unique(flatten(list(brands)))::BIGINT AS brands,
    list_unique(flatten(list(shops)))::BIGINT AS shops,
    min(price) AS lowest_price, median(price::DOUBLE) AS median_price
FROM lowest
GROUP BY scraped_at, depth, main_category, sub_category, child_category
