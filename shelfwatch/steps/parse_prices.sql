-- uses: sightings
SELECT scraped_at, product_id, listing_id, price, original_price, amount,
    try_cast(regexp_extract(digits, '^ *\d{1,15} *$') AS BIGINT) AS original_amount
FROM (SELECT *, replace(replace(original_price, 'Rp', ''), '.', '') AS digits FROM sightings)
