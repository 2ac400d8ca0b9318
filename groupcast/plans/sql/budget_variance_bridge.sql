WITH per_series AS (
  SELECT PnL_Group, Renewal_Month,
         COUNT(*) FILTER (BudgetCase = 2024010) AS rows_a, COUNT(*) FILTER (BudgetCase = 2024040) AS rows_b,
         COALESCE(SUM(Renewal) FILTER (BudgetCase = 2024010), 0) AS a, COALESCE(SUM(Renewal) FILTER (BudgetCase = 2024040), 0) AS b,
         COALESCE(SUM(expiries) FILTER (BudgetCase = 2024010), 0) AS exp_a, COALESCE(SUM(expiries) FILTER (BudgetCase = 2024040), 0) AS exp_b
  FROM budget_output WHERE BudgetCase IN (2024010, 2024040)
  GROUP BY PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, Renewal_Month
),
effects AS (
  SELECT *, CASE WHEN rows_a > 0 AND rows_b > 0 AND exp_a <> 0 THEN (exp_b - exp_a) * a / exp_a ELSE 0 END AS volume FROM per_series
)
SELECT PnL_Group, Renewal_Month, SUM(a) AS renewal_a, SUM(volume) AS volume_effect,
       SUM(CASE WHEN rows_a > 0 AND rows_b > 0 THEN b - a - volume ELSE 0 END) AS rate_effect,
       SUM(CASE WHEN rows_a = 0 THEN b ELSE 0 END) AS new_series, SUM(CASE WHEN rows_b = 0 THEN -a ELSE 0 END) AS dropped_series, SUM(b) AS renewal_b
FROM effects
WHERE Renewal_Month IN (SELECT Renewal_Month FROM budget_output WHERE BudgetCase = 2024010)
  AND Renewal_Month IN (SELECT Renewal_Month FROM budget_output WHERE BudgetCase = 2024040)
GROUP BY PnL_Group, Renewal_Month
