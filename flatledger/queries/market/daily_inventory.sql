WITH offers AS (FROM ${offer_lives} WHERE days >= 1),
calendar AS (
    SELECT city, offer_type,
           unnest(generate_series(min(offer_first_seen), max(offer_last_seen),
                                  INTERVAL 1 DAY))::DATE AS ds
    FROM offers
    GROUP BY city, offer_type
)
SELECT c.*, count(o.city) AS n_on_market, count(*) FILTER (offer_first_seen = ds) AS n_new,
       count(*) FILTER (offer_last_seen = ds) AS n_last_seen
FROM calendar c
LEFT JOIN offers o ON o.city = c.city AND o.offer_type = c.offer_type
                  AND ds BETWEEN offer_first_seen AND offer_last_seen
GROUP BY ALL
