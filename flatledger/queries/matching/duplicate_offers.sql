WITH offers AS ${priced_offers}
SELECT a.offer_source_id AS id_a, b.offer_source_id AS id_b, a.price AS price_a, b.price AS price_b,
       coalesce(a.offer_source = b.offer_source, false) AS same_advertiser
FROM offers a JOIN offers b USING (offer_type, city, district, neighbourhood, no_rooms)
WHERE a.offer_source_id < b.offer_source_id
  AND abs(a.hundredths - b.hundredths) <= 100
  AND a.price <= 1.1 * b.price AND b.price <= 1.1 * a.price
  AND a.offer_first_seen <= b.offer_last_seen AND b.offer_first_seen <= a.offer_last_seen
