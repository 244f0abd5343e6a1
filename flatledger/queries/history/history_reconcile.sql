WITH logged AS ${logged_days},
shown AS (
    SELECT source, ds, offer_source_id, min(price) AS staged_price
    FROM staged_offers s
    WHERE offer_source_id IS NOT NULL AND price IS NOT NULL
      AND ds <= (SELECT max(ds) FROM logged WHERE merged AND source = s.source)
    GROUP BY ALL
)
SELECT source, ds, s.offer_source_id, merged IS TRUE AS day_merged, staged_price, sk_offer,
       h.price AS history_price,
       CASE WHEN NOT EXISTS (FROM offer_history WHERE offer_source_id = s.offer_source_id)
                THEN 'unknown_offer'
            WHEN sk_offer IS NULL THEN 'no_period'
            WHEN staged_price = h.price THEN 'match' ELSE 'price_differs' END AS verdict
FROM shown s
LEFT JOIN logged USING (source, ds)
LEFT JOIN offer_history h
    ON h.offer_source_id = s.offer_source_id AND ds BETWEEN price_start AND offer_last_seen
QUALIFY row_number() OVER (PARTITION BY source, ds, s.offer_source_id ORDER BY sk_offer DESC) = 1
