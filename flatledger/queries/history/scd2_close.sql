FROM ${scd2_merge}
WHERE sk_offer IN (SELECT sk_offer FROM ${change_classify} WHERE etl_action = 'SCD2')
