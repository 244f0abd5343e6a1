WITH dated AS (SELECT *, DATE '2020-09-25' AS target FROM offer_history),
sightings AS (
    FROM staged_offers SEMI JOIN (FROM ${logged_days} WHERE merged) USING (source, ds)
    WHERE price IS NOT NULL
), remaining AS (
    SELECT *,
           offer_source_id IN (SELECT offer_source_id FROM dated WHERE price_start > target)
               AND row_number() OVER (
                   PARTITION BY offer_source_id ORDER BY price_start DESC, sk_offer DESC) = 1
               AS reopens,
           CASE WHEN offer_last_seen > target THEN coalesce(
               (SELECT max(ds) FROM sightings s
                WHERE s.offer_source_id = h.offer_source_id AND ds BETWEEN h.price_start AND target),
               price_start) END AS seen
    FROM dated h
    WHERE price_start <= target
)
SELECT * EXCLUDE (target, reopens, seen) REPLACE (
           coalesce(seen, offer_last_seen) AS offer_last_seen,
           coalesce(seen - offer_first_seen + 1, offer_days_total)::INTEGER AS offer_days_total,
           if(reopens, true, row_actv_flg) AS row_actv_flg,
           if(reopens, '9999-12-31', price_end::VARCHAR) AS price_end)
FROM remaining
