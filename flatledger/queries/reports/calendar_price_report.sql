WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(offer_first_seen)), max(offer_last_seen),
                                  INTERVAL 1 MONTH))::DATE AS period
    FROM offer_history
), offers AS (
    SELECT *
    FROM offer_history JOIN months
        ON greatest(offer_first_seen, price_start) <= last_day(period) AND offer_last_seen >= period
    WHERE offer_source_id IS NOT NULL AND offer_type = 'rent'
      AND city IN ('bydgoszcz', 'gdańsk', 'katowice', 'kraków', 'lublin', 'łódź', 'poznań',
                   'szczecin', 'warszawa', 'wrocław')
    QUALIFY row_number() OVER (
        PARTITION BY period, offer_source_id
        ORDER BY price_end DESC, sk_offer DESC) = 1
)
SELECT * RENAME (period AS month_start) FROM ${banded_prices}
