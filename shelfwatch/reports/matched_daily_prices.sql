-- uses: judged_sightings
SELECT scrape_date, product_id, listing_id, shop_id, city, amount AS price, pack_count,
    amount / pack_count AS unit_price
FROM judged_sightings
WHERE listing_id IS NOT NULL AND amount > 0
    AND similarity > 30 AND has_brand AND own_size = comp_size AND pack_count > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY scrape_date, product_id, listing_id
    ORDER BY scraped_at DESC, amount, pack_count DESC, shop_id NULLS LAST, city NULLS LAST
)
