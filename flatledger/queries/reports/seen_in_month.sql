SELECT sk_offer, offer_source_id, city, area, price, price_start
FROM offer_history
WHERE greatest(month(offer_first_seen), month(price_start)) <= 11 AND month(offer_last_seen) >= 11
