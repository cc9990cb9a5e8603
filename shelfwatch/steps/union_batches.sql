-- uses: scan_table, search_listings_load
FROM scan_table UNION ALL FROM search_listings_load
