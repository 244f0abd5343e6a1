WITH sightings AS (
    FROM staged_offers
    SEMI JOIN (FROM ${first_arrivals} WHERE ds > high_water_mark) USING (source, ds)
)
FROM ${fresh_history}
