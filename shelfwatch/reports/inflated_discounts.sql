-- uses: shop_listing_prices
SELECT shop_id, competitor_id, run_at, lag(sale_price) OVER listing AS previous_price,
    normal_price, sale_price,
    (normal_price - sale_price) / normal_price AS claimed_cut,
    (previous_price - sale_price) / previous_price AS real_cut,
    normal_price * 20 > previous_price * 21 AS is_inflated
FROM (
    FROM shop_listing_prices
    WHERE competitor_id IS NOT NULL AND sale_price > 0 AND normal_price > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY shop_id, competitor_id, run_at ORDER BY sale_price, normal_price DESC
    )
)
WINDOW listing AS (PARTITION BY shop_id, competitor_id ORDER BY run_at)
QUALIFY normal_price > sale_price AND NOT lag(normal_price > sale_price) OVER listing
