-- The names that the catalog match compares: ours, and the titles in the price book.
-- uses: shop_price_book_load
SELECT product_name AS name FROM own_products UNION SELECT product FROM shop_price_book_load
