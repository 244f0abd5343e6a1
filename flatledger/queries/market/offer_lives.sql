SELECT v.*, e.price AS first_price, (v.offer_last_seen - v.offer_first_seen + 1)::INTEGER AS days,
       v.offer_last_seen < (SELECT max(offer_last_seen) - 7 FROM offer_history) AS has_ended
FROM ${latest_versions} v JOIN ${earliest_versions} e USING (offer_source_id)
WHERE v.city IS NOT NULL AND v.offer_type IS NOT NULL
