SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, lines, variants FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY lower(trim(PnL_Group)), lower(trim(PnL_Category)), lower(trim(PnL_Line)),
         lower(trim(PnL_Subline)), lower(trim(Product_Period)), lower(trim(Expirations)), NumberOfPeriods,
         lower(trim(Company)), lower(trim(Customer_Type)), lower(trim(finregion_2016))) AS variants
  FROM (SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, COUNT(*) AS lines FROM renewal_records GROUP BY ALL)) WHERE variants >= 2
