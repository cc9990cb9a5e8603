-- uses: name_similarity, listing_size_and_pack
WITH pairs AS (
    SELECT similarity, (own_size = comp_size) IS TRUE AS same_size, is_match
    FROM (
        SELECT keyword, listing_name, bool_and(same_product) AS is_match
        FROM listing_history
        WHERE same_product IS NOT NULL
        GROUP BY ALL
    )
    JOIN name_similarity USING (keyword, listing_name)
    JOIN listing_size_and_pack USING (keyword, listing_name)
), counts AS (
    SELECT threshold, with_size,
        count(*) FILTER (is_match) AS true_positives,
        count(*) FILTER (NOT is_match) AS false_positives,
        (SELECT count(*) FROM pairs WHERE is_match) - true_positives AS false_negatives
    FROM (
        SELECT range::INTEGER AS threshold, unnest([false, true]) AS with_size
        FROM range(0, 100, 10)
    )
    LEFT JOIN pairs ON similarity > threshold AND (same_size OR NOT with_size)
    GROUP BY threshold, with_size
)
SELECT *,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM counts
