WITH cut AS (
    SELECT line_id, file_name, ds, source,
           regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){16}') AS is_whole,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM snapshot_lines JOIN ${snapshot_names} USING (file_name)
), untyped AS (
    SELECT line_id, file_name, ds, source,
           CASE WHEN NOT is_whole THEN 'shape'
                WHEN f[1] IS DISTINCT FROM ds::VARCHAR THEN 'ds'
                WHEN f[2] IS DISTINCT FROM source THEN 'source' END AS flaw,
           f[3] AS offer_source_id, f[4] AS offer_type, f[5] AS offer_title, f[6] AS offer_url,
           f[7] AS offer_location_raw, f[8] AS province, f[9] AS county, f[10] AS city,
           f[11] AS district, f[12] AS neighbourhood, f[13] AS no_rooms, f[14] AS price,
           f[15] AS area, f[16] AS offer_source
    FROM cut
), typed AS ${typed_offers}
SELECT line_id, typed.file_name, typed.problem, sound.* EXCLUDE (line_id, file_name, problem)
FROM typed LEFT JOIN (FROM typed WHERE problem IS NULL) sound USING (line_id)
