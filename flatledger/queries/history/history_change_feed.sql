-- Each day's winner is traced to the version of the caught-up history that it went into.
WITH sightings AS (FROM staged_offers SEMI JOIN ${mergeable_days} USING (source, ds)),
winners AS (SELECT offer_source_id, ds, price AS bid FROM ${daily_winners}),
old AS ${current_versions},
touched AS (
    SELECT h.*, old.sk_offer IS NULL AS is_new,
           if(is_new, h.price_start, DATE '0001-01-01') AS since,
           lead(since) OVER (PARTITION BY h.offer_source_id ORDER BY h.sk_offer) AS closed_on,
           h.sk_offer = min(h.sk_offer) OVER (PARTITION BY h.offer_source_id) AS is_first,
           if(is_new, true, old.row_actv_flg) AS open_flag,
           if(is_new, '9999-12-31', old.price_end::VARCHAR) AS open_end
    FROM ${scd2_catch_up} h LEFT JOIN old ON old.sk_offer = h.sk_offer
    WHERE old.sk_offer IS NOT NULL OR h.sk_offer NOT IN (SELECT sk_offer FROM offer_history)
), days AS (
    SELECT ds, CASE WHEN ds > since THEN 'extend' WHEN is_first THEN 'insert' ELSE 'open' END change,
           t.* REPLACE (ds AS offer_last_seen,
                        (ds - offer_first_seen + 1)::INTEGER AS offer_days_total,
                        open_flag AS row_actv_flg,
                        open_end AS price_end)
    FROM touched t JOIN winners USING (offer_source_id)
    WHERE ds = since OR (ds > since AND bid = price AND coalesce(ds < closed_on, true))
    UNION ALL
    SELECT closed_on, 'close', * FROM touched WHERE closed_on IS NOT NULL
)
SELECT * EXCLUDE (is_new, since, closed_on, is_first, open_flag, open_end)
FROM days WHERE change IN ('insert', 'open')
UNION ALL BY NAME
SELECT ds, change, sk_offer, offer_source_id, price, offer_first_seen, offer_last_seen,
       offer_days_total, row_actv_flg, price_start, price_end
FROM days WHERE change IN ('extend', 'close')
