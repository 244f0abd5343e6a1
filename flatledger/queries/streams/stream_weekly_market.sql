SELECT date_trunc('week', ds)::DATE AS week_start, city, offer_type,
       count(DISTINCT offer_source_id) AS n_offers,
       count(DISTINCT (offer_source_id, ds)) AS n_offer_days,
       min(price) AS min_price, max(price) AS max_price
FROM staged_offers
WHERE offer_source_id IS NOT NULL AND city IS NOT NULL AND offer_type IS NOT NULL
GROUP BY ALL
