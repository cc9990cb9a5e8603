-- uses: scan_table
FROM scan_table QUALIFY scrape_date = max(scrape_date) OVER ()
