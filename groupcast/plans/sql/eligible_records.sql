-- Feed lines usable by the forecast with cutoff 2024-04-01 and horizon 12.
SELECT * FROM renewal_records
WHERE Renewal_Month < DATE '2025-04-01' AND Customer_Type <> 'Not Evaluated'
  AND IsPrimaryProduct = 1 AND isFreeRevenue = 0 AND free_trial_flag = 0
