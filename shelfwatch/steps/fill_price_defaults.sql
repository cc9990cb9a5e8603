-- uses: flatten_shop_listings, shop_listing_prices
SELECT run_at, shop_id, showcase_id, page, position, sale_price_text, normal_price_text,
    discount_text, normal_price, discount
FROM flatten_shop_listings
JOIN shop_listing_prices USING (run_at, shop_id, showcase_id, page, position)
