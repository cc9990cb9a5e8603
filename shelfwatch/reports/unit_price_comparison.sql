-- uses: judged_sightings, daily_costs
WITH own AS (
    SELECT product_id, min(product_name) AS product_name FROM own_products GROUP BY ALL
), measures AS (
    SELECT text,
        regexp_extract(
            lower(text),
            '\b(\d+(?:[.,]\d+)?)[\s\v]?(gram|g|ml|litre|liter|l|kilogram|kg|gr|mg|lembar)\b',
            ['number', 'unit']
        ) AS size,
        CASE
            WHEN size['unit'] = 'lembar' THEN 'sheet'
            WHEN size['unit'] IN ('ml', 'l', 'liter', 'litre') THEN 'ml'
            ELSE 'g'
        END AS base_unit,
        try_cast(replace(size['number'], ',', '.') AS DOUBLE) * CASE
            WHEN size['unit'] IN ('kg', 'kilogram', 'l', 'liter', 'litre') THEN 1000
            WHEN size['unit'] = 'mg' THEN 0.001
            ELSE 1
        END AS content
    FROM (SELECT product_name AS text FROM own UNION SELECT listing_name FROM sightings)
)
SELECT DISTINCT product_id, listing_id, listing_name, amount AS price, theirs.base_unit,
    theirs.content * pack_count AS quantity,
    100 * amount / quantity AS price_per_100,
    100 * cogs::DOUBLE / ours.content AS cost_per_100
FROM judged_sightings
JOIN own USING (product_id)
JOIN measures theirs ON theirs.text = listing_name
JOIN measures ours ON ours.text = product_name AND ours.base_unit = theirs.base_unit
LEFT JOIN daily_costs USING (product_id, scrape_date)
WHERE scrape_date = (SELECT max(scrape_date) FROM sightings) AND listing_id IS NOT NULL
    AND amount > 0 AND similarity > 50 AND pack_count > 0
    AND theirs.content > 0 AND ours.content > 0
