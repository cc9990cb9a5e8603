-- uses: scan_table
FROM scan_table
