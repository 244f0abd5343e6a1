WITH old_history AS (FROM offer_history), sightings AS ${day_slice}
FROM ${merged_history}
