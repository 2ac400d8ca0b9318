SELECT record_id, reason, loaded_at FROM (
  SELECT record_id, loaded_at,
         CASE WHEN Renewal_Month IS NULL THEN 'month_missing'
              WHEN day(Renewal_Month) <> 1 THEN 'month_not_first'
              WHEN IsPrimaryProduct IS NULL OR IsPrimaryProduct NOT IN (0, 1)
                OR isFreeRevenue IS NULL OR isFreeRevenue NOT IN (0, 1)
                OR free_trial_flag IS NULL OR free_trial_flag NOT IN (0, 1) THEN 'flag_invalid' END AS reason
  FROM renewal_records) WHERE reason IS NOT NULL
