WITH files AS (
    SELECT file_name, count(*) AS n_lines,
           regexp_extract(file_name, '(?s)^(.+)_(\d{4}_\d\d_\d\d)\.csv$', ['source', 'day'])
               AS parts
    FROM snapshot_lines
    GROUP BY file_name
)
SELECT file_name, parts.source AS source,
       try_cast(replace(parts.day, '_', '-') AS DATE) AS ds, n_lines
FROM files
WHERE ds IS NOT NULL
