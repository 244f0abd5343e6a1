WITH old_history AS (FROM offer_history),
sightings AS (FROM staged_offers SEMI JOIN ${mergeable_days} USING (source, ds))
FROM ${merged_history}
