-- The shops that are segmented, with what they are segmented by.
-- uses: sightings
WITH priced AS (
    SELECT *, replace(replace(original_price, 'Rp', ''), '.', '') AS digits,
        try_cast(regexp_extract(digits, '^ *\d{1,15} *$') AS BIGINT) AS original_amount
    FROM sightings
    WHERE shop_id IS NOT NULL AND listing_id IS NOT NULL AND amount > 0
)
SELECT shop_id, count(DISTINCT listing_id) AS listings, geomean(amount) AS typical_price,
    count(*) FILTER (original_amount > amount) / count(*) AS promo_share
FROM priced
GROUP BY shop_id
