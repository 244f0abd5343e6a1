WITH sightings AS (FROM staged_offers QUALIFY ds = max(ds) OVER (PARTITION BY offer_source_id))
SELECT offer_source_id, sk_offer, ds,
       h.offer_type IS DISTINCT FROM s.offer_type AS type_changed,
       h.offer_title IS DISTINCT FROM s.offer_title AS title_changed,
       h.offer_location_raw IS DISTINCT FROM s.offer_location_raw AS location_changed,
       h.no_rooms IS DISTINCT FROM s.no_rooms AS rooms_changed,
       h.area IS DISTINCT FROM s.area AS area_changed,
       h.offer_source IS DISTINCT FROM s.offer_source AS advertiser_changed
FROM ${latest_versions} h JOIN ${daily_winners} s USING (offer_source_id)
WHERE type_changed OR title_changed OR location_changed OR rooms_changed OR area_changed
   OR advertiser_changed
