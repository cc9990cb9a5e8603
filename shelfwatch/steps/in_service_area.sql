-- uses: sightings
SELECT scraped_at, product_id, listing_id, city FROM sightings WHERE is_nearby
