SELECT 'staged_offers' AS origin, ds, source, NULL::BIGINT AS sk_offer, * EXCLUDE (ds, source)
FROM staged_offers
UNION ALL BY NAME
SELECT 'offer_history' AS origin, * REPLACE (price_end::VARCHAR AS price_end) FROM offer_history
UNION ALL BY NAME
SELECT 'etl_tracker' AS origin, * FROM etl_tracker
