WITH centred AS (
    SELECT sk_offer, city, offer_type, price::DOUBLE / area::DOUBLE AS price_m2,
           median(price_m2) OVER (PARTITION BY city, offer_type) AS median_m2
    FROM offer_history
    WHERE city IS NOT NULL AND offer_type IS NOT NULL AND price IS NOT NULL
      AND area > 0 AND isfinite(area)
)
SELECT *, median(abs(price_m2 - median_m2)) OVER (PARTITION BY city, offer_type) AS mad_m2,
       if(price_m2 < median_m2, 'low', 'high') AS side
FROM centred
QUALIFY mad_m2 > 0 AND 0.6745 * abs(price_m2 - median_m2) > 3.5 * mad_m2
