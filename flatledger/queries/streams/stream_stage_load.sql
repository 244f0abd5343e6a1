WITH files AS (
    SELECT file_name, count(*) AS n_lines, count(DISTINCT offer_source_id) AS ids,
           CASE WHEN count(parsed.line_id) = 0 THEN 'ignored'
                WHEN file_name NOT IN (SELECT file_name FROM ${unstaged_days}) THEN 'skipped'
                WHEN count(problem) > 0 THEN 'failed' ELSE 'loaded' END AS outcome
    FROM snapshot_lines LEFT JOIN ${snapshot_read} parsed USING (line_id, file_name)
    GROUP BY file_name
)
SELECT file_name, outcome, n_lines, if(outcome = 'loaded', n_lines, 0) AS n_staged,
       if(outcome = 'loaded', ids, 0) AS n_offers
FROM files
