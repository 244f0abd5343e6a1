WITH offers AS ${offer_lives},
endings AS (
    SELECT city, offer_type, days,
           (SELECT count(*) FROM offers r
            WHERE r.city = o.city AND r.offer_type = o.offer_type AND r.days >= o.days)
               AS n_at_risk,
           count(*) AS n_ended
    FROM offers o
    WHERE has_ended
    GROUP BY city, offer_type, days
)
SELECT *,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY city, offer_type ORDER BY days)
           AS survival
FROM endings
