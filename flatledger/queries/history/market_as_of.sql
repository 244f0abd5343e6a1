SELECT offer_source_id, sk_offer, city, offer_type, area, price, price_start,
       offer_last_seen < DATE '2020-03-15' AS in_gap
FROM offer_history
WHERE price_start <= DATE '2020-03-15'
  AND offer_source_id IN (
      SELECT offer_source_id FROM offer_history WHERE offer_last_seen >= DATE '2020-03-15')
QUALIFY row_number() OVER (
    PARTITION BY offer_source_id
    ORDER BY price_start DESC, sk_offer DESC) = 1
