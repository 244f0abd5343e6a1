SELECT sk_offer, offer_source_id, price_start FROM ${scd2_backfill}
