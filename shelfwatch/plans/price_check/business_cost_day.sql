-- In the daily job, the business day's costs and priorities apply to whichever day is matched.
-- uses: sightings
SELECT DISTINCT scrape_date, DATE '2024-01-15' AS date_key FROM sightings
