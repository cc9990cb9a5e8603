-- uses: judged_sightings
SELECT scrape_date,
    CASE
        WHEN NOT is_nearby THEN 'outside_area'
        WHEN amount IS NULL THEN 'bad_price'
        WHEN highest IS NULL THEN 'no_cost'
        WHEN highest <= amount THEN 'not_cheaper'
        WHEN coalesce(similarity, 0) <= 30 THEN 'dissimilar'
        WHEN NOT has_brand THEN 'other_brand'
        WHEN (own_size = comp_size) IS NOT TRUE THEN 'other_size'
        WHEN coalesce(pack_count, 0) = 0 THEN 'bad_pack'
        ELSE 'candidate'
    END AS outcome,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY scrape_date) AS share
FROM judged_sightings
LEFT JOIN (
    SELECT product_id, date_key AS scrape_date, max(round(cogs)) AS highest
    FROM product_costs
    GROUP BY ALL
) USING (product_id, scrape_date)
GROUP BY scrape_date, outcome
