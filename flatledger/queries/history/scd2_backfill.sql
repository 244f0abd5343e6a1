WITH sightings AS (FROM staged_offers)
FROM ${fresh_history}
