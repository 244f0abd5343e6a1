WITH offers AS (SELECT *, year(offer_last_seen) AS year FROM ${priced_offers})
SELECT a.offer_source_id,
       row_number() OVER (PARTITION BY a.offer_source_id
                          ORDER BY abs(a.hundredths - b.hundredths), b.offer_source_id)::INTEGER
           AS position,
       b.offer_source_id AS comparable_id, abs(a.hundredths - b.hundredths) / 100 AS area_gap,
       b.price AS comparable_price
FROM offers a JOIN offers b USING (offer_type, city, district, no_rooms, year)
WHERE a.offer_source_id <> b.offer_source_id
QUALIFY position <= 5
