-- The listings that the category model scores, with their latest category.
SELECT listing_id,
    first(category_name ORDER BY scraped_at DESC, category_name) FILTER (category_name IS NOT NULL)
        AS label,
    listing_id[-1] IN ('0', '5') AS held_out
FROM listing_history
WHERE listing_id IS NOT NULL
GROUP BY listing_id
