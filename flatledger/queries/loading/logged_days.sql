SELECT table_name[5:] AS source, ds,
       bool_or(stg_loaded IS TRUE) AS staged, max(stg_load_ts) FILTER (stg_loaded) AS staged_at,
       bool_or(dwh_loaded IS TRUE) AS merged, max(dwh_load_ts) FILTER (dwh_loaded) AS merged_at
FROM etl_tracker
WHERE starts_with(table_name, 'stg_')
GROUP BY ALL
