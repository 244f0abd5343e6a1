SELECT city, district, year(offer_last_seen)::INTEGER AS year,
       count(*) FILTER (offer_type = 'rent') AS n_rent,
       count(*) FILTER (offer_type IN ('sell', 'sell_new')) AS n_sale,
       median(price_m2) FILTER (offer_type = 'rent') AS rent_m2,
       median(price_m2) FILTER (offer_type IN ('sell', 'sell_new')) AS sale_m2,
       12 * rent_m2 / sale_m2 AS gross_yield
FROM ${priced_offers}
WHERE city IS NOT NULL AND district IS NOT NULL
GROUP BY city, district, year
HAVING n_rent > 0 AND n_sale > 0
