-- uses: shop_listing_prices
WITH intervals AS (
    SELECT shop_id, competitor_id, max(discount) > 0 AS promoted,
        greatest(max(sold) - lag(max(sold)) OVER listing, 0) AS units,
        day - lag(day) OVER listing AS days
    FROM (SELECT *, CAST(make_timestamp(epoch_us(run_at)) AS DATE) AS day FROM shop_listing_prices)
    WHERE competitor_id IS NOT NULL AND sold IS NOT NULL AND discount IS NOT NULL
    GROUP BY shop_id, competitor_id, day
    WINDOW listing AS (PARTITION BY shop_id, competitor_id ORDER BY day)
    QUALIFY days IS NOT NULL
)
SELECT shop_id, count(DISTINCT competitor_id) AS listings,
    sum(units) FILTER (promoted) / sum(days) FILTER (promoted) AS promoted_rate,
    sum(units) FILTER (NOT promoted) / sum(days) FILTER (NOT promoted) AS regular_rate,
    promoted_rate / nullif(regular_rate, 0) AS lift
FROM (
    FROM intervals QUALIFY count(DISTINCT promoted) OVER (PARTITION BY shop_id, competitor_id) = 2
)
GROUP BY shop_id
