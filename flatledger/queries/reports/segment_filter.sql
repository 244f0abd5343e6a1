SELECT sk_offer, offer_source_id, city, area, price, price_start
FROM offer_history
WHERE offer_type = 'rent'
  AND city IN ('bydgoszcz', 'gdańsk', 'katowice', 'kraków', 'lublin', 'lódź', 'poznań',
               'szczecin', 'warszawa', 'wrocław')
