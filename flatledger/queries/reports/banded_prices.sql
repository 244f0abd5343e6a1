-- Price statistics of `offers` by period, city and area band. The mean is rounded in whole grosze.
WITH totals AS (
    SELECT period, city, area_category, count(*) AS no_offers, max(price) AS max_price,
           min(price) AS min_price, sum(price * 100)::HUGEINT AS grosze, count(price) AS priced
    FROM offers JOIN ${area_bands} ON area > above AND area <= up_to
    GROUP BY ALL
)
SELECT * EXCLUDE (grosze, priced),
       (sign(grosze) * ((abs(grosze) + 50 * priced) // (100 * priced)))::BIGINT AS avg_price
FROM totals
