-- uses: scan_table
SELECT *,
    CASE
        WHEN listing_id IS NULL THEN 'missing_id'
        WHEN regexp_full_match(replace(replace(price, 'Rp', ''), '.', ''), ' *\d{1,15} *') THEN NULL
        ELSE 'unreadable_price'
    END AS reason
FROM scan_table
