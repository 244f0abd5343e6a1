SELECT source, ds, count(*) OVER (PARTITION BY source, ds) AS n_offers, offer_source_id,
       min(price) AS price
FROM staged_offers
WHERE offer_source_id IS NOT NULL
GROUP BY source, ds, offer_source_id
QUALIFY row_number() OVER (
    PARTITION BY source, ds ORDER BY md5(concat_ws('|', '0', source, ds, offer_source_id))) = 1
