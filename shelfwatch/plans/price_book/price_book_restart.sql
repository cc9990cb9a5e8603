-- uses: shop_run_log, shop_price_book_load
WITH logged AS (
    SELECT run_at, stage AS source,
        count(*) FILTER (status = 'finish') AS finishes,
        coalesce(sum(row_count), 0)::BIGINT AS logged_rows,
        count(*) FILTER (status = 'error') AS failed_shops
    FROM shop_run_log
    GROUP BY ALL
), held AS (
    SELECT date AS run_at, source, count(*) AS written, count(DISTINCT competitor_id) AS listed
    FROM shop_price_book_load
    GROUP BY ALL
)
SELECT run_at, source, coalesce(written, 0) AS row_count, coalesce(listed, 0) AS listings,
    finishes, logged_rows, failed_shops
FROM logged LEFT JOIN held USING (run_at, source)
