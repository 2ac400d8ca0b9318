-- uses: renewal_panel
SELECT m.PnL_Group, m.PnL_Category, m.PnL_Line, m.PnL_Subline, m.Product_Period, m.Expirations, m.NumberOfPeriods, m.Company, m.Customer_Type, m.finregion_2016, m.Renewal_Month, m.tot_expiration_units, m.tot_renewal_units, c.lines
FROM monthly m JOIN (SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, Renewal_Month, COUNT(*) AS lines FROM eligible GROUP BY ALL) c
  ON m.PnL_Group IS NOT DISTINCT FROM c.PnL_Group AND m.PnL_Category IS NOT DISTINCT FROM c.PnL_Category
 AND m.PnL_Line IS NOT DISTINCT FROM c.PnL_Line AND m.PnL_Subline IS NOT DISTINCT FROM c.PnL_Subline
 AND m.Product_Period IS NOT DISTINCT FROM c.Product_Period AND m.Expirations IS NOT DISTINCT FROM c.Expirations
 AND m.NumberOfPeriods IS NOT DISTINCT FROM c.NumberOfPeriods AND m.Company IS NOT DISTINCT FROM c.Company
 AND m.Customer_Type IS NOT DISTINCT FROM c.Customer_Type AND m.finregion_2016 IS NOT DISTINCT FROM c.finregion_2016
 AND m.Renewal_Month = c.Renewal_Month
