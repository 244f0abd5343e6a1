SELECT records.* EXCLUDE (record_id, problem)
FROM ${conform_records} records JOIN ${schema_check} USING (source, ds)
WHERE verdict = 'ok'
QUALIFY count(problem) OVER (PARTITION BY source, ds) = 0
