-- uses: renewal_panel
SELECT 'eligible' AS stage, COUNT(*) AS rows, COUNT(DISTINCT (PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016)) AS series FROM eligible
UNION ALL SELECT 'monthly', COUNT(*), COUNT(DISTINCT (PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016)) FROM monthly
UNION ALL SELECT 'axis', COUNT(*), CAST(NULL AS BIGINT) FROM axis
UNION ALL SELECT 'series', COUNT(*), COUNT(DISTINCT uID) FROM series
UNION ALL SELECT 'history', COUNT(*), COUNT(DISTINCT uID) FROM history
UNION ALL SELECT 'dense', COUNT(*), COUNT(DISTINCT uID) FROM dense
UNION ALL SELECT 'modelled', COUNT(*), COUNT(DISTINCT uID) FROM modelled
UNION ALL SELECT 'published', COUNT(*), COUNT(DISTINCT uID) FROM published
