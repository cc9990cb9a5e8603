-- uses: history
WITH pairs AS (
    SELECT DISTINCT keyword, listing_name,
        '\b(\d+(?:[.,]\d+)?)[\s\v]?(?:gram|g|ml|litre|liter|l|kilogram|kg|gr|mg|lembar)\b' AS size
    FROM history
    WHERE listing_name IS NOT NULL
), counted AS (
    SELECT *,
        regexp_extract(lower(listing_name), '\bisi\b[\s\v]*([^\s\v]+)', 1) AS after_isi,
        regexp_replace(after_isi, '[^a-z0-9]', ' ', 'g') AS token,
        coalesce(
            nullif(regexp_extract(token, '(\d+)x\s*\d', 1), ''),
            nullif(regexp_extract(token, '(\d+)pc|pcs|bks|sachet', 1), ''),
            nullif(regexp_extract(token, '^\d+$'), ''),
            '1'
        ) AS digits
    FROM pairs
)
SELECT keyword, listing_name,
    nullif(regexp_extract(lower(keyword), size, 1), '') AS own_size,
    nullif(regexp_extract(lower(listing_name), size, 1), '') AS comp_size,
    CASE WHEN length(digits) <= 15 THEN CAST(digits AS BIGINT) END AS pack_count
FROM counted
