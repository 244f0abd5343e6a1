SELECT 'staging' AS origin, ds, source, NULL::BIGINT AS sk_offer, * EXCLUDE (ds, source)
FROM ${snapshot_stamp}
UNION ALL BY NAME
SELECT 'working_set' AS origin, * FROM ${change_classify}
UNION ALL BY NAME
SELECT 'history' AS origin, * REPLACE (price_end::VARCHAR AS price_end) FROM offer_history
UNION ALL BY NAME
SELECT 'tracker' AS origin, * FROM etl_tracker
