-- The history with the listings of the business day's planned searches appended.
-- uses: search_worklist, search_listings_load
SELECT *, shop.city AS city FROM listing_history
UNION ALL BY NAME
SELECT * EXCLUDE (scrape_date)
FROM search_listings_load SEMI JOIN search_worklist USING (product_id, keyword)
WHERE scrape_date = '2024-01-15'
