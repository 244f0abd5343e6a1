WITH steps AS (
    SELECT *, lag(h) OVER w AS earlier, lead(sk_offer) OVER w IS NULL AS is_last
    FROM offer_history h
    WINDOW w AS (PARTITION BY offer_source_id ORDER BY price_start, sk_offer)
), checks AS (
    SELECT sk_offer, unnest(if(offer_source_id IS NULL, ['null_id'], [
        if(offer_first_seen > price_start OR price_start > offer_last_seen, 'date_order', NULL),
        if(offer_days_total <> offer_last_seen - offer_first_seen + 1, 'days_total', NULL),
        if(row_actv_flg IS DISTINCT FROM is_last, 'active_flag', NULL),
        if(price_end <> if(is_last, DATE '9999-12-31', offer_last_seen), 'price_end', NULL),
        if(price_start <= earlier.price_end, 'overlap', NULL),
        if(price = earlier.price, 'same_price', NULL)])) AS rule, offer_source_id
    FROM steps
)
FROM checks WHERE rule IS NOT NULL
