-- The sightings, with the service area of the wider rules.
-- uses: sightings as usual_sightings
SELECT * REPLACE (is_nearby OR city IS NOT DISTINCT FROM 'Semarang' AS is_nearby)
FROM usual_sightings
