WITH RECURSIVE offers AS ${latest_versions},
linked AS (
    SELECT b.*, a.offer_source_id AS previous_id
    FROM offers b
    LEFT JOIN offers a
        ON a.offer_source = b.offer_source AND a.offer_type = b.offer_type
       AND a.offer_title = b.offer_title AND a.offer_location_raw = b.offer_location_raw
       AND a.area = b.area AND a.offer_first_seen < b.offer_first_seen
       AND b.offer_first_seen BETWEEN a.offer_last_seen + 1 AND a.offer_last_seen + 30
    QUALIFY row_number() OVER (
        PARTITION BY b.offer_source_id
        ORDER BY a.offer_last_seen DESC, a.offer_source_id) = 1
), chains AS (
    SELECT offer_source_id, offer_source_id AS original_id, 0 AS n_relistings,
           offer_first_seen AS began
    FROM linked WHERE previous_id IS NULL
    UNION ALL
    SELECT l.offer_source_id, original_id, n_relistings + 1, began
    FROM chains c JOIN linked l ON l.previous_id = c.offer_source_id
)
SELECT offer_source_id, previous_id, original_id, n_relistings,
       (offer_last_seen - began + 1)::INTEGER AS true_days
FROM linked JOIN chains USING (offer_source_id)
