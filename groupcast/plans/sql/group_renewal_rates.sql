SELECT PnL_Group, PnL_Category, Renewal_Month, expired, renewed,
       CASE WHEN expired > 0 AND renewed IS NOT NULL THEN CAST(renewed AS DOUBLE) / expired END AS rate
FROM (SELECT PnL_Group, PnL_Category, Renewal_Month, CAST(SUM(expiration_units) AS BIGINT) AS expired,
             CAST(SUM(renewal_units) AS BIGINT) AS renewed
      FROM renewal_records
      WHERE Renewal_Month < DATE '2024-04-01' AND Customer_Type <> 'Not Evaluated'
        AND IsPrimaryProduct = 1 AND isFreeRevenue = 0 AND free_trial_flag = 0
      GROUP BY ALL)
