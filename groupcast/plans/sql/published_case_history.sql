SELECT BudgetCase, RunDate, COUNT(*) AS rows,
       COUNT(DISTINCT (PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016)) AS series,
       MIN(Renewal_Month) AS first_month, MAX(Renewal_Month) AS last_month, SUM(Renewal) AS renewal, CAST(SUM(expiries) AS BIGINT) AS expiries
FROM budget_output GROUP BY BudgetCase, RunDate
