WITH drops AS (
    SELECT *, ((first_price - price) * 100)::BIGINT / (first_price * 100)::BIGINT AS drop_share
    FROM ${offer_lives}
    WHERE NOT has_ended AND price > 0 AND price < first_price
)
SELECT city, offer_type,
       row_number() OVER (PARTITION BY city, offer_type
                          ORDER BY drop_share DESC, offer_source_id)::INTEGER AS position,
       offer_source_id, first_price, price, drop_share
FROM drops
QUALIFY position <= 10
