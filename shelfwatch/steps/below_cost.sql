-- uses: add_unit_gap
SELECT scraped_at, product_id, listing_id, comp_price, cogs FROM add_unit_gap
