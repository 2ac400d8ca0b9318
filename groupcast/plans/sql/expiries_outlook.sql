SELECT PnL_Group, Renewal_Month, CAST(SUM(expiration_units) AS BIGINT) AS expiration_units, COUNT(*) AS lines
FROM renewal_records
WHERE Renewal_Month >= DATE '2024-04-01' AND Renewal_Month < DATE '2025-04-01' AND Customer_Type <> 'Not Evaluated'
  AND IsPrimaryProduct = 1 AND isFreeRevenue = 0 AND free_trial_flag = 0
GROUP BY ALL
