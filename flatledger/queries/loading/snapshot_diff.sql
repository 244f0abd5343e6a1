WITH shown AS (
    SELECT source, ds, offer_source_id AS id, min(price) AS price,
           min(ds) OVER (PARTITION BY source, offer_source_id) AS first_day
    FROM staged_offers
    WHERE offer_source_id IS NOT NULL
    GROUP BY source, ds, offer_source_id
), days AS (
    SELECT source, ds, lag(ds) OVER w AS previous_ds, lag(count(*), 1, 0) OVER w AS previous_n
    FROM shown
    GROUP BY source, ds
    WINDOW w AS (PARTITION BY source ORDER BY ds)
)
SELECT d.source, d.ds, previous_ds,
       count(*) FILTER (today.first_day = d.ds) AS n_new,
       count(*) FILTER (today.first_day < d.ds AND earlier.id IS NULL) AS n_returned,
       count(earlier.id) AS n_kept,
       count(*) FILTER (today.price <> earlier.price) AS n_repriced,
       previous_n - n_kept AS n_gone
FROM days d
JOIN shown today ON (today.source, today.ds) = (d.source, d.ds)
LEFT JOIN shown earlier
    ON earlier.source = d.source AND earlier.ds = previous_ds AND earlier.id = today.id
GROUP BY d.source, d.ds, previous_ds, previous_n
