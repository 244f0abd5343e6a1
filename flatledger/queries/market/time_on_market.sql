SELECT city, offer_type, area_category, count(*) AS n_offers, avg(days) AS mean_days,
       median(days) AS median_days, count(*) FILTER (price < first_price) AS n_reduced
FROM ${offer_lives} JOIN ${area_bands} ON area > above AND area <= up_to
WHERE has_ended
GROUP BY ALL
