-- The row of `sightings` that counts for each offer and day.
SELECT *
FROM sightings
WHERE offer_source_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY offer_source_id, ds
    ORDER BY price, source, offer_type, offer_title, offer_url, offer_location_raw, province,
             county, city, district, neighbourhood, no_rooms, area, offer_source) = 1
