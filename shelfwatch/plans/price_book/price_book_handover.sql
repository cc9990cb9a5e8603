-- uses: shop_price_rows
SELECT *, CAST(make_timestamp(epoch_us(date)) AS DATE) AS date_key FROM shop_price_rows
