WITH offers AS (SELECT *, offer_type AS period FROM ${latest_versions})
SELECT * RENAME (period AS offer_type) FROM ${banded_prices}
