SELECT sk_offer, c.offer_source_id, etl_action, h.price AS old_price, c.price AS new_price,
       h.offer_last_seen, c.ds
FROM ${change_classify} c JOIN offer_history h USING (sk_offer)
WHERE etl_action IS NOT NULL
