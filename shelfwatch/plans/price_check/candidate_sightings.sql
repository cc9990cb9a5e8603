-- The candidates of every day, each with the time of its run.
-- uses: cheap_sightings, name_similarity, listing_size_and_pack
WITH branded AS (
    SELECT cheap_sightings.*,
        CAST(date_trunc('month', date_key) AS DATE) AS month_year,
        string_split(lower(keyword), ' ') AS pieces,
        if(
            contains(lower(keyword), lower(brand_name)),
            lower(brand_name),
            pieces[if(length(pieces[1]) >= 3, 1, 2)]
        ) AS brand
    FROM cheap_sightings LEFT JOIN own_products USING (product_id)
)
SELECT product_id, lower(listing_name) AS comp_name, keyword, similarity, comp_price, cogs, url,
    city, brand AS brand_name, pack_count, 'units matched' AS size_match,
    ((cogs::DECIMAL(38, 2) * 100)::HUGEINT * pack_count - comp_price * 100)
        / ((cogs::DECIMAL(38, 2) * 100)::HUGEINT * pack_count) AS perc_cheaper,
    pareto_tag, scrape_date, scraped_at
FROM branded
JOIN name_similarity USING (keyword, listing_name)
JOIN listing_size_and_pack USING (keyword, listing_name)
LEFT JOIN product_priorities USING (product_id, month_year)
WHERE similarity > 30 AND contains(comp_name, brand) AND own_size = comp_size AND pack_count > 0
