SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, lines, lines / total AS share, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations, NumberOfPeriods, Company, Customer_Type, finregion_2016, COUNT(*) AS lines, RANK() OVER (ORDER BY COUNT(*) DESC) AS rank_no,
         (SELECT COUNT(*) FROM renewal_records) AS total
  FROM renewal_records GROUP BY ALL) WHERE rank_no <= 20
