-- uses: renewal_panel
-- RunDate is the run time, not part of the comparison.
SELECT m.PnL_Group, m.PnL_Category, m.PnL_Line, m.PnL_Subline, m.Product_Period, m.Expirations, m.NumberOfPeriods, m.Company, m.Customer_Type, m.finregion_2016, a.Renewal_Month, tr.uID, 1 AS isPrimaryProduct, 0 AS isFreeRevenue,
       CASE WHEN tr.mean_rate BETWEEN 0 AND 1 THEN tr.mean_rate ELSE 0.0 END AS Renewal_rate,
       m.tot_expiration_units AS expiries,
       (CASE WHEN tr.mean_rate BETWEEN 0 AND 1 THEN tr.mean_rate ELSE 0.0 END) * m.tot_expiration_units AS Renewal,
       2024040 AS BudgetCase
FROM trail_rates tr
JOIN axis a ON a.t BETWEEN a.act_max_t + 1 AND a.act_max_t + 12
JOIN monthly_ids m ON m.uID = tr.uID AND m.Renewal_Month = a.Renewal_Month
