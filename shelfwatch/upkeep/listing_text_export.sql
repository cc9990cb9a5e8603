-- uses: sightings
SELECT scrape_date, count(*) AS row_count, count(*) - count(price) AS null_prices,
    count(*) FILTER (price = '') AS empty_prices, count(*) - count(shop) AS null_shops,
    count(DISTINCT city) AS cities, coalesce(sum(strlen(listing_name)), 0)::BIGINT AS name_bytes
FROM sightings
GROUP BY scrape_date
