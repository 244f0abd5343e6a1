WITH texts AS (
    SELECT source, ds, COLUMNS(* EXCLUDE (source, ds))::VARCHAR
    FROM (SELECT * REPLACE (if(area = 0, 0, area) AS area) FROM staged_offers)
)
SELECT source, ds, field, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       n_null / count(*) AS null_share,
       lag(null_share) OVER (PARTITION BY source, field ORDER BY ds) AS previous_null_share
FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (source, ds))))
GROUP BY source, ds, field
