-- uses: shop_page_items
WITH texts AS (
    SELECT *,
        trim(replace(replace(item ->> '$.price.text_idr', 'Rp', ''), '.', ''), ' ') AS sale,
        trim(replace(replace(item ->> '$.campaign.original_price_fmt', 'Rp', ''), '.', ''), ' ')
            AS original,
        coalesce(nullif(original, ''), sale) AS normal,
        coalesce(nullif(item ->> '$.campaign.discounted_percentage', ''), '0') AS percent,
        list_filter(
            list_transform(
                item ->> '$.label_groups[*].title',
                lambda title: regexp_extract(title, '(\d+)\+? terjual', 1)
            ),
            lambda digits: digits <> ''
        )[1] AS units
    FROM shop_page_items
)
SELECT run_at, shop_id, showcase_id, page, position,
    item ->> 'product_id' AS competitor_id,
    item ->> 'name' AS product,
    item ->> 'product_url' AS url,
    try_cast(regexp_extract(normal, '^ *\d{1,15} *$') AS BIGINT) AS normal_price,
    try_cast(regexp_extract(sale, '^ *\d{1,15} *$') AS BIGINT) AS sale_price,
    try_cast(regexp_extract(percent, '^ *\d{1,15} *$') AS BIGINT) AS discount,
    concat(item ->> '$.campaign.start_date', ' _ ', item ->> '$.campaign.end_date') AS promo,
    try_cast(regexp_extract(units, '^ *\d{1,15} *$') AS BIGINT) AS sold,
    try_cast(regexp_extract(item ->> '$.stats.reviewCount', '^ *\d{1,15} *$') AS BIGINT)
        AS "reviewCount",
    try_cast(regexp_extract(item ->> '$.stats.rating', '^[-+.eE\d ]+$') AS DOUBLE) AS rating
FROM texts
