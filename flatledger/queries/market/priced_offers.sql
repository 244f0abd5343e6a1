SELECT *, price::DOUBLE / area::DOUBLE AS price_m2, round(area::DOUBLE * 100) AS hundredths
FROM ${latest_versions}
WHERE price > 0 AND area > 0 AND isfinite(area)
