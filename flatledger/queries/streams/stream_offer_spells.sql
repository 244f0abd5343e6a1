WITH days AS (
    SELECT offer_source_id, ds, min(price) AS price,
           ds - lag(ds) OVER (PARTITION BY offer_source_id ORDER BY ds) > 7 AS returns
    FROM staged_offers
    WHERE offer_source_id IS NOT NULL
    GROUP BY offer_source_id, ds
)
SELECT offer_source_id, min(ds) AS spell_start, max(ds) AS spell_end, count(*) AS days_seen,
       min(price) AS min_price
FROM (SELECT *, count(*) FILTER (returns) OVER (PARTITION BY offer_source_id ORDER BY ds) AS spell
      FROM days)
GROUP BY offer_source_id, spell
