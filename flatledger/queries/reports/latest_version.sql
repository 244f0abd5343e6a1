WITH versions AS (FROM offer_history)
FROM ${november_offers}
