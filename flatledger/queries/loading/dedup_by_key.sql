WITH sightings AS (
    SELECT *, count(*) OVER w AS n_rows, count(DISTINCT price) OVER w AS n_prices
    FROM staged_offers
    WINDOW w AS (PARTITION BY offer_source_id, ds)
)
FROM ${daily_winners}
