SELECT DISTINCT * FROM ${accepted_records}
