SELECT sk_offer, offer_source, * EXCLUDE (sk_offer, offer_source, ds, source, old_price),
       CASE WHEN sk_offer IS NULL THEN 'insert' WHEN price = old_price THEN 'update'
            WHEN price <> old_price THEN 'SCD2' END AS etl_action,
       ds
FROM ${match_current}
