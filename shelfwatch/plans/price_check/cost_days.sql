-- The day whose costs and priorities apply to each day of the history: that day itself.
-- uses: sightings
SELECT DISTINCT scrape_date, scrape_date AS date_key FROM sightings
