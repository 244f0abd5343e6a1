-- The history of `sightings` alone.
WITH old_history AS (FROM offer_history LIMIT 0)
FROM ${merged_history}
