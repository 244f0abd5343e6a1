SELECT * EXCLUDE (record_id, problem) FROM ${conform_records} WHERE problem IS NULL
