-- The history with each row's day, the amount of its price and whether the seller is nearby.
-- uses: history
SELECT *,
    CAST(make_timestamp(epoch_us(scraped_at)) AS DATE) AS scrape_date,
    try_cast(regexp_extract(replace(replace(price, 'Rp', ''), '.', ''), '^ *\d{1,15} *$') AS BIGINT)
        AS amount,
    coalesce(city IN (
        'Jakarta Selatan', 'Jakarta Pusat', 'Jakarta Barat', 'Jakarta Timur', 'Jakarta Utara',
        'Bogor', 'Kab. Bogor', 'Depok', 'Tangerang', 'Tangerang Selatan', 'Kab. Tangerang',
        'Bekasi', 'Kab. Bekasi', ''
    ), false) AS is_nearby
FROM history
