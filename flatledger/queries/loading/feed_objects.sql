SELECT record_id, ds, source,
       if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
FROM feed_records
