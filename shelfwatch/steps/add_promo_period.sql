-- uses: shop_listing_prices
SELECT run_at, shop_id, showcase_id, page, position, promo FROM shop_listing_prices
