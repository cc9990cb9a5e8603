-- uses: shop_page_items
SELECT * EXCLUDE (item), item ->> 'product_id' AS product_id, item ->> 'name' AS name,
    item ->> 'product_url' AS product_url
FROM shop_page_items
