WITH files AS ${snapshot_names},
stored AS (SELECT source, ds, count(html) AS n_pages FROM listing_pages GROUP BY ALL),
known AS (SELECT source, ds FROM files UNION SELECT source, ds FROM stored),
calendar AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM known
),
wanted AS (SELECT DISTINCT source, calendar.ds FROM known, calendar)
SELECT source, ds, source || strftime(ds, '_%Y_%m_%d.csv') AS file_name,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_pages, 0) AS n_pages,
       CASE WHEN n_lines > 0 THEN 'present' WHEN n_pages > 0 THEN 'to_extract'
            ELSE 'lost' END AS state
FROM wanted LEFT JOIN files USING (source, ds) LEFT JOIN stored USING (source, ds)
