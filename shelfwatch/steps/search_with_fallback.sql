-- uses: search_listings_load
FROM search_listings_load
