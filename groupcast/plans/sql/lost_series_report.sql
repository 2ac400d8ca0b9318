-- uses: renewal_panel
SELECT s.PnL_Group, s.PnL_Category, s.PnL_Line, s.PnL_Subline, s.Product_Period, s.Expirations, s.NumberOfPeriods, s.Company, s.Customer_Type, s.finregion_2016, s.uID,
       CASE WHEN s.PnL_Group IS NULL OR s.PnL_Category IS NULL OR s.PnL_Line IS NULL OR s.PnL_Subline IS NULL
                 OR s.Product_Period IS NULL OR s.Expirations IS NULL OR s.NumberOfPeriods IS NULL
                 OR s.Company IS NULL OR s.Customer_Type IS NULL OR s.finregion_2016 IS NULL THEN 'null_key'
            WHEN s.hist_cnt IS NULL THEN 'no_history'
            WHEN s.uID NOT IN (SELECT uID FROM history) THEN 'off_month_history'
            ELSE 'no_expiries' END AS reason
FROM series s
WHERE s.uID NOT IN (SELECT uID FROM published)
