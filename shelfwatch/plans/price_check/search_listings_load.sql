-- uses: search_payloads
WITH results AS (
    SELECT run_at, product_id, keyword, 'found' AS search_type, item, item AS direct
    FROM search_payloads, unnest(payload -> '$.products[*]') AS items(item)
    UNION ALL
    SELECT run_at, product_id, keyword,
        concat('not found using new keyword: ', suggestion ->> 'keyword'), item, NULL
    FROM search_payloads,
        unnest(payload -> '$.related.otherRelated[*]') AS suggestions(suggestion),
        unnest(suggestion -> '$.product[*]') AS items(item)
    WHERE len(payload -> '$.products[*]') = 0
)
SELECT product_id, keyword, search_type,
    item ->> 'id' AS listing_id,
    item ->> 'name' AS listing_name,
    item ->> 'price' AS price,
    direct ->> 'originalPrice' AS original_price,
    item ->> 'countReview' AS count_review,
    direct ->> 'categoryName' AS category_name,
    item ->> 'url' AS url,
    direct ->> '$.shop.shopId' AS shop_id,
    item ->> '$.shop.city' AS city,
    run_at AS scraped_at,
    CAST(make_timestamp(epoch_us(run_at)) AS DATE) AS scrape_date
FROM results
