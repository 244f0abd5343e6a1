SELECT *
FROM offer_history
WHERE offer_source_id IS NOT NULL AND row_actv_flg IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY offer_source_id ORDER BY sk_offer DESC) = 1
