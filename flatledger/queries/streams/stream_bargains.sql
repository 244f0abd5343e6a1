WITH benchmarks AS (
    SELECT city, district, offer_type, median(price::DOUBLE / area::DOUBLE) AS benchmark_m2
    FROM offer_history
    WHERE offer_source_id IS NOT NULL AND price > 0 AND area > 0 AND isfinite(area)
    GROUP BY ALL
)
SELECT offer_source_id, city, district, offer_type, min(ds) AS first_ds, min(price) AS best_price,
       benchmark_m2
FROM staged_offers JOIN benchmarks USING (city, district, offer_type)
WHERE offer_source_id IS NOT NULL AND price > 0 AND area > 0 AND isfinite(area)
  AND round(price::DOUBLE / area::DOUBLE / benchmark_m2, 6) < 0.85
GROUP BY ALL
