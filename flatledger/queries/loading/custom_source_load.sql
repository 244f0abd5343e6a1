WITH sightings AS ${accepted_records}
FROM ${fresh_history}
