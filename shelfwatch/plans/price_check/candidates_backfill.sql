-- uses: candidate_sightings
SELECT * EXCLUDE (scraped_at) FROM candidate_sightings
