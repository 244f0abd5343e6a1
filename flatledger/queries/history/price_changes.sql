WITH steps AS (
    SELECT *, lag(h) OVER (PARTITION BY offer_source_id ORDER BY price_start, sk_offer) AS earlier
    FROM offer_history h
    WHERE offer_source_id IS NOT NULL
)
SELECT sk_offer, offer_source_id, city, offer_type,
       row_number() OVER (PARTITION BY offer_source_id ORDER BY price_start, sk_offer)::INTEGER
           AS change_no,
       price_start AS changed_on, earlier.price AS old_price, price AS new_price,
       price::DOUBLE / nullif(earlier.price, 0)::DOUBLE AS change_ratio,
       (price_start - earlier.price_start)::INTEGER AS days_held,
       (price_start - earlier.offer_last_seen - 1)::INTEGER AS days_unseen
FROM steps
WHERE price <> earlier.price
