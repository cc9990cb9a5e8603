-- uses: sightings
SELECT product_id, keyword, search_type, listing_id, listing_name, price, original_price,
    count_review, category_name, url, shop_id, city, scraped_at, scrape_date
FROM (SELECT DISTINCT * FROM sightings)
