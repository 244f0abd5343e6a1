WITH sightings AS (
    FROM staged_offers SEMI JOIN (FROM ${logged_days} WHERE staged) USING (source, ds)
),
old AS (SELECT * EXCLUDE (sk_offer) FROM ${stream_history}),
new AS (SELECT * EXCLUDE (sk_offer) FROM ${fresh_history})
SELECT offer_source_id, price_start,
       CASE WHEN old.price_end IS NULL THEN 'added' WHEN new.price_end IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old.price AS old_price, new.price AS new_price,
       old.offer_last_seen AS old_last_seen, new.offer_last_seen AS new_last_seen
FROM old FULL JOIN new USING (offer_source_id, price_start)
WHERE old IS DISTINCT FROM new
