SELECT sk_offer, offer_source_id, month(offer_first_seen)::INTEGER AS month_first_seen,
       month(offer_last_seen)::INTEGER AS month_last_seen
FROM offer_history
