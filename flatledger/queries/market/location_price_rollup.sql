SELECT offer_type,
       CASE grouping(city, district, neighbourhood)
            WHEN 7 THEN 'all' WHEN 3 THEN 'city' WHEN 1 THEN 'district' ELSE 'neighbourhood'
       END AS level,
       city, district, neighbourhood, count(*) AS n_offers,
       sum(price)::DOUBLE / sum(area::DOUBLE) AS mean_price_m2, median(price_m2) AS median_price_m2
FROM ${priced_offers}
WHERE offer_type IS NOT NULL
GROUP BY offer_type, ROLLUP (city, district, neighbourhood)
