WITH marked AS (
    SELECT *,
        CASE
            WHEN starts_with(search_type, 'not found using new keyword: ') THEN search_type[30:]
        END AS suggestion
    FROM listing_history
), best AS (
    SELECT product_id, keyword, suggestion AS top_suggestion,
        count(DISTINCT listing_id) AS top_listings
    FROM marked
    WHERE suggestion IS NOT NULL
    GROUP BY product_id, keyword, suggestion
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, keyword ORDER BY top_listings DESC, suggestion
    )
)
SELECT product_id, keyword, count(DISTINCT scraped_at) AS runs,
    count(DISTINCT scraped_at) FILTER (suggestion IS NOT NULL) AS fallback_runs,
    count(DISTINCT suggestion) AS suggestions, top_suggestion, top_listings
FROM marked JOIN best USING (product_id, keyword)
GROUP BY ALL
