WITH layouts AS (
    SELECT source, ds, json_keys(object) AS layout FROM ${feed_objects}
), strangers AS (
    SELECT source, ds, string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM (SELECT source, ds, unnest(layout) AS name FROM layouts)
    WHERE name NOT IN (
        SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (ds, source) FROM staged_offers))
    GROUP BY ALL
)
SELECT source, ds, count(*) AS n_records, count(*) - count(layout) AS n_malformed,
       count(DISTINCT layout) AS n_layouts, coalesce(names, '') AS unknown_fields,
       CASE WHEN n_malformed > 0 THEN 'malformed' WHEN n_layouts > 1 THEN 'multiple_schemas'
            WHEN names IS NOT NULL THEN 'unknown_field' ELSE 'ok' END AS verdict
FROM layouts LEFT JOIN strangers USING (source, ds)
GROUP BY source, ds, names
