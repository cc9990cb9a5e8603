-- uses: wider_products as eligible_products, extended_history as history
-- uses: wider_sightings as sightings, business_cost_day as cost_days, wider_shortlist as shortlist
-- uses: stock_offers_load, daily_detail_requests
WITH offered AS (
    SELECT *, (cogs::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM stock_offers_load
    WHERE CAST(make_timestamp(epoch_us(scraped_at)) AS DATE) = '2024-01-15'
), events AS (
    SELECT product_id, 'listing' AS kind
    FROM search_listings_load SEMI JOIN search_worklist USING (product_id, keyword)
    WHERE scrape_date = '2024-01-15'
    UNION ALL BY NAME
    SELECT product_id, 'candidate' AS kind FROM match_candidates
    UNION ALL BY NAME
    SELECT DISTINCT product_id, 'request' AS kind, url, is_due
    FROM shortlist JOIN daily_detail_requests USING (url)
    UNION ALL BY NAME
    SELECT product_id, 'offer' AS kind FROM offered
    UNION ALL BY NAME
    SELECT product_id, 'report' AS kind, url, price
    FROM offered LEFT JOIN own_products USING (product_id)
    WHERE try_cast(regexp_extract(stock, '^ *\d{1,15} *$') AS BIGINT) > 20
        AND (200 * (cents - price * 100) + cents) // (2 * cents) > 3
)
SELECT product_id,
    count(*) FILTER (kind = 'listing') AS listings,
    count(*) FILTER (kind = 'candidate') AS candidates,
    count(*) FILTER (kind = 'request') AS requests,
    count(*) FILTER (is_due) AS unanswered,
    count(*) FILTER (kind = 'offer') AS offers,
    count(*) FILTER (kind = 'report') AS report_rows,
    min(price) AS best_price,
    first(url ORDER BY price, url) FILTER (kind = 'report') AS best_url
FROM (SELECT DISTINCT product_id FROM search_worklist) LEFT JOIN events USING (product_id)
GROUP BY product_id
