-- The price book with each row's shop.
-- uses: shop_listing_prices, shop_page_chains, showcase_worklist
SELECT DISTINCT shop_id, competitor_id, competitor_id AS competitor_skuid, product,
    title AS category, NULL::VARCHAR AS unit, normal_price, sale_price,
    NULL::VARCHAR AS "unitPrice", promo, discount, NULL::VARCHAR AS quantity,
    NULL::VARCHAR AS "samedayQuantity", sold, NULL::VARCHAR AS "stockType",
    NULL::VARCHAR AS out_of_stock, 'marketplace' AS web, source, "reviewCount", rating,
    run_at AS date, NULL::BIGINT AS own_product_id, url
FROM shop_listing_prices
JOIN shop_page_chains USING (run_at, shop_id, showcase_id)
JOIN showcase_worklist USING (run_at, shop_id, showcase_id)
WHERE status = 'complete' AND page - 1 BETWEEN 0 AND last_page
    AND sale_price + normal_price + discount IS NOT NULL
