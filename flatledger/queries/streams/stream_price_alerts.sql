SELECT offer_source_id, ds, lag(ds) OVER days AS previous_ds,
       lag(min(price)) OVER days AS old_price, min(price) AS new_price
FROM staged_offers
WHERE offer_source_id IS NOT NULL AND price > 0
GROUP BY offer_source_id, ds
WINDOW days AS (PARTITION BY offer_source_id ORDER BY ds)
QUALIFY new_price <= 0.95 * old_price
