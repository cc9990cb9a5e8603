-- uses: conform_listings
SELECT scraped_at AS run_at, product_id, keyword, search_type, listing_id AS id,
    listing_name AS name, price, url, city
FROM conform_listings
