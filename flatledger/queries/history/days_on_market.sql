SELECT offer_source_id, offer_first_seen, offer_last_seen,
       (offer_last_seen - offer_first_seen + 1)::INTEGER AS days_on_market
FROM ${latest_versions}
