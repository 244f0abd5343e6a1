WITH days AS (
    SELECT source, ds, staged IS TRUE AS staged, staged_at, merged IS TRUE AS merged, merged_at,
           coalesce(max(ds) FILTER (merged) OVER (PARTITION BY source), DATE '1990-01-01')
               AS high_water_mark,
           coalesce(n, 0) AS n_rows
    FROM ${logged_days}
    FULL JOIN (SELECT source, ds, count(*) AS n FROM staged_offers GROUP BY ALL) USING (source, ds)
)
SELECT *, CASE WHEN merged THEN 'merged' WHEN NOT staged THEN 'unstaged'
               WHEN ds > high_water_mark THEN 'pending' ELSE 'late' END AS state
FROM days
