-- uses: candidates_backfill
SELECT * FROM candidates_backfill WHERE scrape_date = (SELECT max(scrape_date) FROM sightings)
