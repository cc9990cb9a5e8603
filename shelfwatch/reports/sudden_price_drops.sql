-- uses: sightings
SELECT listing_id, scrape_date, price, count(*) OVER week AS past_days,
    avg(price) OVER week AS past_mean, min(price) OVER week AS past_lowest
FROM (
    SELECT listing_id, scrape_date, min(amount) AS price
    FROM sightings
    WHERE listing_id IS NOT NULL AND amount > 0
    GROUP BY ALL
)
WINDOW week AS (
    PARTITION BY listing_id ORDER BY scrape_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY past_days >= 3 AND price * past_days * 100 < 85 * sum(price) OVER week
