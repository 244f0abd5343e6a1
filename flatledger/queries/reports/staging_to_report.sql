WITH versions AS ${scd2_backfill}, offers AS (SELECT *, 11 AS period FROM ${november_offers})
SELECT * EXCLUDE (period) FROM ${banded_prices}
