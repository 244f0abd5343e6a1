SELECT * EXCLUDE (line_id, file_name, problem)
FROM ${snapshot_read} SEMI JOIN ${unstaged_days} USING (file_name)
QUALIFY count(problem) OVER (PARTITION BY file_name) = 0
