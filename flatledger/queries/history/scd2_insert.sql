FROM ${scd2_merge} ANTI JOIN offer_history USING (sk_offer)
WHERE offer_source_id IN (
    SELECT offer_source_id FROM ${change_classify} WHERE etl_action = 'insert')
