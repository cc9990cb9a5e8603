-- uses: shop_page_items
WITH counts AS (
    SELECT shop_id, item ->> 'product_id' AS listing_id, run_at,
        lower(list_filter(
            item ->> '$.label_groups[*].title', lambda title: contains(lower(title), 'terjual')
        )[1]) AS label,
        regexp_extract(label, '([0-9]+(?:,[0-9]+)?)(rb)?', ['number', 'unit']) AS found,
        floor(
            try_cast(replace(found['number'], ',', '.') AS DECIMAL(33, 15))
            * if(found['unit'] = 'rb', 1000, 1)
        ) AS units
    FROM shop_page_items
), spans AS (
    SELECT shop_id, listing_id,
        first(units ORDER BY run_at, units DESC)::BIGINT AS first_sold,
        first(units ORDER BY run_at DESC, units DESC)::BIGINT AS last_sold,
        date_diff(
            'day', make_timestamp(epoch_us(min(run_at))), make_timestamp(epoch_us(max(run_at)))
        )::INTEGER AS span_days
    FROM counts
    WHERE listing_id IS NOT NULL AND units < 1000000000000000
    GROUP BY shop_id, listing_id
)
SELECT *, greatest(last_sold - first_sold, 0) / span_days AS units_per_day,
    (rank() OVER (PARTITION BY shop_id ORDER BY units_per_day DESC))::INTEGER AS shop_rank
FROM spans
WHERE span_days > 0
