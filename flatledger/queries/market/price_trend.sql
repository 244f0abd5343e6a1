WITH monthly AS (
    SELECT city, offer_type, date_trunc('month', offer_first_seen)::DATE AS month_start,
           count(*) AS n_offers, median(price::DOUBLE / area::DOUBLE) AS median_price_m2
    FROM ${earliest_versions}
    WHERE city IS NOT NULL AND offer_type IS NOT NULL AND price > 0 AND area > 0 AND isfinite(area)
    GROUP BY ALL
)
SELECT m.*, m.median_price_m2 / a.median_price_m2 AS month_ratio,
       m.median_price_m2 / b.median_price_m2 AS year_ratio
FROM monthly m
LEFT JOIN monthly a ON a.city = m.city AND a.offer_type = m.offer_type
                   AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly b ON b.city = m.city AND b.offer_type = m.offer_type
                   AND b.month_start = m.month_start - INTERVAL 1 YEAR
