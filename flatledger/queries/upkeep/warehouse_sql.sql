WITH offers AS MATERIALIZED ${scd2_merge},
merged_now AS (
    SELECT source, ds, true AS is_merged_now FROM ${mergeable_days} WHERE ds = DATE '2020-10-01'),
sighted AS (
    SELECT source, ds, offer_source_id,
           EXISTS (FROM offers o WHERE o.offer_source_id = s.offer_source_id) AS is_known,
           EXISTS (FROM offers o WHERE o.offer_source_id = s.offer_source_id
                   AND s.ds BETWEEN o.price_start AND o.offer_last_seen) AS is_covered
    FROM staged_offers s)
SELECT source, ds, merged OR is_merged_now IS TRUE AS merged, count(*) AS n_rows,
       count(DISTINCT offer_source_id) AS n_offers,
       count(DISTINCT offer_source_id) FILTER (is_known) AS n_known,
       count(DISTINCT offer_source_id) FILTER (is_covered) AS n_covered
FROM sighted
JOIN ${logged_days} USING (source, ds)
LEFT JOIN merged_now USING (source, ds)
WHERE staged
GROUP BY ALL
