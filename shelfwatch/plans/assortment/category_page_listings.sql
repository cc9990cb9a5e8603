-- Every listing of every category page, asked for or not.
-- uses: category_payloads
SELECT run_at, category_id, brand_value,
    item ->> 'id' AS listing_id,
    item ->> 'name' AS name,
    item ->> 'url' AS url,
    item ->> 'price' AS price,
    try_cast(regexp_extract(item ->> 'priceInt', '^ *\d{1,15} *$') AS BIGINT) AS price_int,
    try_cast(regexp_extract(item ->> 'countReview', '^ *\d{1,15} *$') AS BIGINT) AS count_review,
    try_cast(regexp_extract(item ->> 'discountPercentage', '^ *\d{1,15} *$') AS BIGINT)
        AS discount_percentage,
    item ->> '$.shop.id' AS shop_id,
    item ->> '$.shop.location' AS shop_location
FROM category_payloads, unnest(payload -> '$.data[*]') AS items(item)
