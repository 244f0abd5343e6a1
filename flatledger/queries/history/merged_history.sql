-- `old_history` after merging the days of `sightings`.
WITH winners AS ${daily_winners},
matched AS (
    SELECT * FROM old_history
    WHERE row_actv_flg IS NOT FALSE AND offer_source_id IN (SELECT offer_source_id FROM winners)
    QUALIFY row_number() OVER (PARTITION BY offer_source_id ORDER BY sk_offer DESC) = 1
), origins AS (
    FROM matched
    UNION ALL BY NAME
    SELECT * EXCLUDE (ds, source), ds AS offer_first_seen
    FROM winners ANTI JOIN matched USING (offer_source_id)
    QUALIFY ds = min(ds) OVER (PARTITION BY offer_source_id)
), steps AS (
    SELECT offer_source_id, w.ds, w.price,
           lag(w.price, 1, o.price) OVER days IS DISTINCT FROM w.price AS reprices,
           o.sk_offer IS NULL AND w.ds = o.offer_first_seen AS inserts
    FROM winners w JOIN origins o USING (offer_source_id)
    WHERE inserts OR (w.price IS NOT NULL AND o.price IS NOT NULL)
    WINDOW days AS (PARTITION BY offer_source_id ORDER BY w.ds)
), periods AS (
    SELECT offer_source_id, n, min(price) AS new_price, min(ds) AS began, max(ds) AS seen,
           ((began - (SELECT min(ds) FROM sightings)) * 2 + bool_or(reprices)::INTEGER) * 4096
               + ('0x' || md5(offer_source_id)[:3])::INTEGER AS block,
           n = max(n) OVER (PARTITION BY offer_source_id) AS is_last
    FROM (SELECT *, count(*) FILTER (reprices OR inserts)
                        OVER (PARTITION BY offer_source_id ORDER BY ds) AS n FROM steps)
    GROUP BY offer_source_id, n
), touches AS (
    SELECT sk_offer, max(seen) FILTER (n = 0) AS seen, max(n) > 0 AS closes
    FROM periods JOIN matched USING (offer_source_id)
    GROUP BY sk_offer
)
SELECT h.* REPLACE (
           coalesce(seen, offer_last_seen) AS offer_last_seen,
           coalesce(seen - offer_first_seen + 1, offer_days_total)::INTEGER AS offer_days_total,
           if(closes, false, row_actv_flg) AS row_actv_flg,
           if(closes, coalesce(seen, offer_last_seen), price_end)::VARCHAR AS price_end)
FROM old_history h LEFT JOIN touches USING (sk_offer)
UNION ALL
SELECT o.* REPLACE (
           (SELECT coalesce(max(sk_offer), 0) FROM old_history)
               + block * 10_000_000
               + row_number() OVER (PARTITION BY block ORDER BY offer_source_id) AS sk_offer,
           new_price AS price,
           seen AS offer_last_seen,
           (seen - offer_first_seen + 1)::INTEGER AS offer_days_total,
           is_last AS row_actv_flg,
           began AS price_start,
           if(is_last, '9999-12-31', seen::VARCHAR) AS price_end)
FROM origins o JOIN periods USING (offer_source_id)
WHERE n > 0
