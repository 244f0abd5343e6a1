SELECT *
FROM offer_history
WHERE offer_source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY offer_source_id ORDER BY price_start, sk_offer) = 1
