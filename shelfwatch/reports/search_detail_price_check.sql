-- uses: search_listings_load, detail_offers
WITH shown AS (
    SELECT scraped_at, url, min(amount) AS search_price
    FROM (
        SELECT *, replace(replace(price, 'Rp', ''), '.', '') AS digits,
            try_cast(regexp_extract(digits, '^ *\d{1,15} *$') AS BIGINT) AS amount
        FROM search_listings_load
    )
    WHERE amount IS NOT NULL
    GROUP BY ALL
), pages AS (
    SELECT run_at AS scraped_at, url, count(*) AS offers,
        min(price) FILTER (try_cast(regexp_extract(stock, '^ *\d{1,15} *$') AS BIGINT) > 0)
            AS buyable_price
    FROM detail_offers
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN buyable_price IS NULL THEN 'unavailable'
        WHEN buyable_price > search_price THEN 'dearer'
        ELSE 'confirmed'
    END AS verdict
FROM shown JOIN pages USING (scraped_at, url)
