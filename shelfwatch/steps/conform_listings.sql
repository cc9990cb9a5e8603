-- uses: search_payloads
SELECT product_id, keyword,
    concat('not found using new keyword: ', suggestion ->> 'keyword') AS search_type,
    item ->> 'id' AS listing_id,
    item ->> 'name' AS listing_name,
    item ->> 'price' AS price,
    NULL::VARCHAR AS original_price,
    item ->> 'countReview' AS count_review,
    NULL::VARCHAR AS category_name,
    item ->> 'url' AS url,
    NULL::VARCHAR AS shop_id,
    item ->> '$.shop.city' AS city,
    run_at AS scraped_at,
    CAST(make_timestamp(epoch_us(run_at)) AS DATE) AS scrape_date
FROM search_payloads,
    unnest(payload -> '$.related.otherRelated[*]') AS suggestions(suggestion),
    unnest(suggestion -> '$.product[*]') AS items(item)
