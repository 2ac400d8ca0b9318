SELECT BudgetCase, PnL_Group, Renewal_Month, SUM(Renewal) AS renewal, CAST(SUM(expiries) AS BIGINT) AS expiries,
       COUNT(DISTINCT (PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016)) AS series,
       CASE WHEN SUM(expiries) <> 0 THEN SUM(Renewal) / SUM(expiries) END AS rate
FROM budget_output GROUP BY ALL
