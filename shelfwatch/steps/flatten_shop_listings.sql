-- uses: shop_page_items
SELECT * EXCLUDE (item),
    item ->> 'product_id' AS competitor_id,
    item ->> 'name' AS product,
    item ->> 'product_url' AS url,
    item ->> '$.price.text_idr' AS sale_price_text,
    item ->> '$.campaign.original_price_fmt' AS normal_price_text,
    item ->> '$.campaign.discounted_percentage' AS discount_text,
    item ->> '$.campaign.start_date' AS start_date,
    item ->> '$.campaign.end_date' AS end_date
FROM shop_page_items
