WITH sightings AS ${day_slice}
SELECT w.*, v.sk_offer, v.price AS old_price
FROM ${daily_winners} w LEFT JOIN ${current_versions} v USING (offer_source_id)
