WITH batches AS (
    SELECT source, ds, count(*) AS n_rows, count(DISTINCT s) AS n_distinct_rows,
           count(*) - count(offer_source_id) AS n_null_ids,
           count(DISTINCT offer_source_id) AS n_offers
    FROM staged_offers s
    GROUP BY source, ds
)
SELECT *,
       median(n_offers) OVER (
           PARTITION BY source ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS usual_offers,
       coalesce(n_offers < usual_offers / 2, false) AS is_short
FROM batches
