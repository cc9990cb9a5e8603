-- uses: cheap_sightings
SELECT * EXCLUDE (scraped_at, date_key)
FROM cheap_sightings
WHERE scrape_date = (SELECT max(scrape_date) FROM sightings)
