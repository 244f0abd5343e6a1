WITH offers AS (SELECT *, 11 AS period FROM ${latest_version})
SELECT * EXCLUDE (period) FROM ${banded_prices}
