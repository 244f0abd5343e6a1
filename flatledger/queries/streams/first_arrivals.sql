SELECT table_name[5:] AS source, ds, stg_load_ts AS arrived_at,
       greatest(DATE '1990-01-01', max(ds) OVER (
           PARTITION BY table_name ORDER BY stg_load_ts, ds
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS high_water_mark
FROM (SELECT DISTINCT table_name, ds, stg_load_ts FROM etl_tracker WHERE stg_loaded)
WHERE starts_with(table_name, 'stg_')
QUALIFY row_number() OVER (PARTITION BY table_name, ds ORDER BY stg_load_ts) = 1
