-- uses: sightings, distinct_costs, listing_size_and_pack
SELECT scraped_at, product_id, listing_id, amount AS comp_price, cogs, items AS pack_count,
    (cogs - amount / nullif(items, 0)) / cogs AS perc_cheaper
FROM (
    SELECT *, scrape_date AS date_key, if(listing_name IS NULL, 1, pack_count) AS items
    FROM sightings LEFT JOIN listing_size_and_pack USING (keyword, listing_name)
)
JOIN distinct_costs USING (product_id, date_key)
WHERE round(cogs) > amount
