WITH fields AS (
    SELECT record_id, ds, source, object IS NULL AS is_malformed,
           [nullif(field, '') FOR field IN json_extract_string(object, [
               'offer_source_id', 'offer_type', 'offer_title', 'offer_url', 'offer_location_raw',
               'province', 'county', 'city', 'district', 'neighbourhood',
               'no_rooms', 'price', 'area', 'offer_source'])] AS f
    FROM ${feed_objects}
), untyped AS (
    SELECT record_id, ds, source, if(is_malformed, 'malformed', NULL) AS flaw,
           f[1] AS offer_source_id, f[2] AS offer_type, f[3] AS offer_title, f[4] AS offer_url,
           f[5] AS offer_location_raw, f[6] AS province, f[7] AS county, f[8] AS city,
           f[9] AS district, f[10] AS neighbourhood, f[11] AS no_rooms, f[12] AS price,
           f[13] AS area, f[14] AS offer_source
    FROM fields
), typed AS ${typed_offers}
SELECT record_id, typed.problem, typed.ds, typed.source,
       sound.* EXCLUDE (record_id, problem, ds, source)
FROM typed LEFT JOIN (FROM typed WHERE problem IS NULL) sound USING (record_id)
