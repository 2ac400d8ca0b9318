-- uses: renewal_panel
-- RunDate is the run time, not part of the comparison.
, recent AS (
  SELECT m.* FROM monthly_ids m JOIN axis a USING (Renewal_Month)
  WHERE a.t BETWEEN a.act_max_t - 5 AND a.act_max_t AND m.tot_renewal_units IS NOT NULL
),
ahead AS (
  SELECT m.* FROM monthly_ids m JOIN axis a USING (Renewal_Month)
  WHERE a.t > a.act_max_t AND m.uID NOT IN (SELECT uID FROM dense)
),
levels AS (
  SELECT h.uID, h.Renewal_Month, l.place, l.rate_level, SUM(r.tot_renewal_units) / SUM(r.tot_expiration_units) AS rate
  FROM ahead h
  CROSS JOIN (VALUES (1, 'series'), (2, 'line'), (3, 'category'), (4, 'group'), (5, 'all')) l(place, rate_level)
  JOIN recent r
    ON l.place = 5 OR (r.PnL_Group IS NOT DISTINCT FROM h.PnL_Group
   AND (l.place = 4 OR (r.PnL_Category IS NOT DISTINCT FROM h.PnL_Category
   AND (l.place = 3 OR (r.PnL_Line IS NOT DISTINCT FROM h.PnL_Line AND (l.place = 2 OR r.uID = h.uID))))))
  GROUP BY ALL HAVING SUM(r.tot_expiration_units) > 0
),
best AS (SELECT uID, Renewal_Month, arg_min(rate_level, place) AS rate_level, arg_min(rate, place) AS rate FROM levels GROUP BY ALL)
SELECT h.PnL_Group, h.PnL_Category, h.PnL_Line, h.PnL_Subline, h.Product_Period, h.Expirations, h.NumberOfPeriods, h.Company, h.Customer_Type, h.finregion_2016,
       h.Renewal_Month, h.uID, b.rate_level, 1 AS isPrimaryProduct, 0 AS isFreeRevenue,
       CASE WHEN b.rate BETWEEN 0 AND 1 THEN b.rate ELSE 0.0 END AS Renewal_rate, h.tot_expiration_units AS expiries,
       (CASE WHEN b.rate BETWEEN 0 AND 1 THEN b.rate ELSE 0.0 END) * h.tot_expiration_units AS Renewal, 2024040 AS BudgetCase
FROM ahead h LEFT JOIN best b USING (uID, Renewal_Month)
