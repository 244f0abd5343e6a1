SELECT offer_source_id, v.sk_offer, v.city, v.offer_type, v.price, e.price AS first_price,
       n_versions,
       (v.offer_last_seen - v.offer_first_seen + 1)::INTEGER AS days_on_market,
       ((SELECT max(offer_last_seen) FROM offer_history) - v.offer_last_seen)::INTEGER
           AS days_unseen
FROM ${current_versions} v
JOIN ${earliest_versions} e USING (offer_source_id)
JOIN (SELECT offer_source_id, count(*) AS n_versions FROM offer_history GROUP BY ALL)
    USING (offer_source_id)
