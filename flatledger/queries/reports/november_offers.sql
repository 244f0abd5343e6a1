-- Of `versions`, the last one of each offer that the November report counts.
SELECT sk_offer, offer_source_id, city, area, price, price_start
FROM versions
WHERE offer_type = 'rent'
  AND city IN ('bydgoszcz', 'gdańsk', 'katowice', 'kraków', 'lublin', 'lódź', 'poznań',
               'szczecin', 'warszawa', 'wrocław')
  AND greatest(month(offer_first_seen), month(price_start)) <= 11 AND month(offer_last_seen) >= 11
QUALIFY row_number() OVER (PARTITION BY offer_source_id ORDER BY price_end DESC, sk_offer DESC) = 1
