-- uses: shop_price_rows
SELECT * EXCLUDE (shop_id) FROM shop_price_rows
