SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, Renewal_Month,
       SUM(CASE WHEN BudgetCase = 2024010 THEN Renewal END) AS renewal_a,
       SUM(CASE WHEN BudgetCase = 2024040 THEN Renewal END) AS renewal_b,
       CAST(SUM(CASE WHEN BudgetCase = 2024010 THEN expiries END) AS BIGINT) AS expiries_a,
       CAST(SUM(CASE WHEN BudgetCase = 2024040 THEN expiries END) AS BIGINT) AS expiries_b,
       COALESCE(SUM(CASE WHEN BudgetCase = 2024040 THEN Renewal END), 0) - COALESCE(SUM(CASE WHEN BudgetCase = 2024010 THEN Renewal END), 0) AS delta
FROM budget_output WHERE BudgetCase IN (2024010, 2024040) GROUP BY ALL
