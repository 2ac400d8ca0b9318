-- Shared WITH-chain of the renewal oracles: cutoff 2024-04-01, horizon 12,
-- holdout 3, minimum filled length 10, lookback 6.  Each renewal oracle file
-- that starts with "-- uses: renewal_panel" is this chain plus its own SELECT.
WITH eligible AS (
  SELECT * FROM renewal_records
  WHERE Renewal_Month < DATE '2025-04-01'
    AND Customer_Type <> 'Not Evaluated'
    AND IsPrimaryProduct = 1 AND isFreeRevenue = 0 AND free_trial_flag = 0
),
totals AS (
  SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations,
         NumberOfPeriods, Company, Customer_Type, finregion_2016, Renewal_Month,
         CAST(SUM(expiration_units) AS BIGINT) AS tot_expiration_units,
         CAST(SUM(renewal_units) AS BIGINT) AS tot_renewal_units
  FROM eligible
  GROUP BY ALL
),
monthly AS (
  SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations,
         NumberOfPeriods, Company, Customer_Type, finregion_2016, Renewal_Month,
         tot_expiration_units,
         CASE WHEN Renewal_Month < DATE '2024-04-01' THEN tot_renewal_units END AS tot_renewal_units,
         CAST(SUM(CASE WHEN Renewal_Month < DATE '2024-04-01' THEN 1 END) OVER (
           PARTITION BY PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations,
                        NumberOfPeriods, Company, Customer_Type, finregion_2016) AS BIGINT) AS hist_cnt,
         MIN(Renewal_Month) OVER () AS st_date,
         CAST(CASE WHEN Renewal_Month < DATE '2024-04-01' THEN 1 ELSE 0 END AS INTEGER) AS historial_period
  FROM totals
),
bounds AS (
  SELECT CASE WHEN day(f) = 1 THEN f ELSE CAST(date_trunc('month', f) + INTERVAL 1 MONTH AS DATE) END AS axis_start,
         CAST(date_trunc('month', l) AS DATE) AS last_month
  FROM (SELECT MIN(Renewal_Month) AS f, MAX(Renewal_Month) AS l FROM monthly WHERE historial_period = 1)
  WHERE f IS NOT NULL
),
axis_bounds AS (
  SELECT axis_start, last_month, CAST(datediff('month', axis_start, last_month) + 1 AS INTEGER) AS act_max_t
  FROM bounds
  WHERE datediff('month', axis_start, last_month) + 1 >= 1
),
axis AS (
  SELECT CAST(d AS DATE) AS Renewal_Month,
         CAST(datediff('month', axis_start, CAST(d AS DATE)) + 1 AS INTEGER) AS t,
         act_max_t
  FROM (SELECT axis_start, act_max_t,
               unnest(generate_series(CAST(axis_start AS TIMESTAMP), CAST(last_month AS TIMESTAMP) + INTERVAL 12 MONTH, INTERVAL 1 MONTH)) AS d
        FROM axis_bounds)
),
series AS (
  SELECT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations,
         NumberOfPeriods, Company, Customer_Type, finregion_2016, hist_cnt,
         CAST(ROW_NUMBER() OVER (ORDER BY PnL_Group ASC NULLS FIRST, PnL_Category ASC NULLS FIRST,
              PnL_Line ASC NULLS FIRST, PnL_Subline ASC NULLS FIRST, Product_Period ASC NULLS FIRST,
              Expirations ASC NULLS FIRST, NumberOfPeriods ASC NULLS FIRST, Company ASC NULLS FIRST,
              Customer_Type ASC NULLS FIRST, finregion_2016 ASC NULLS FIRST) AS INTEGER) AS uID
  FROM (SELECT DISTINCT PnL_Group, PnL_Category, PnL_Line, PnL_Subline, Product_Period, Expirations,
               NumberOfPeriods, Company, Customer_Type, finregion_2016, hist_cnt FROM monthly)
),
monthly_ids AS (
  SELECT m.*, s.uID
  FROM monthly m JOIN series s
    ON m.PnL_Group IS NOT DISTINCT FROM s.PnL_Group AND m.PnL_Category IS NOT DISTINCT FROM s.PnL_Category
   AND m.PnL_Line IS NOT DISTINCT FROM s.PnL_Line AND m.PnL_Subline IS NOT DISTINCT FROM s.PnL_Subline
   AND m.Product_Period IS NOT DISTINCT FROM s.Product_Period AND m.Expirations IS NOT DISTINCT FROM s.Expirations
   AND m.NumberOfPeriods IS NOT DISTINCT FROM s.NumberOfPeriods AND m.Company IS NOT DISTINCT FROM s.Company
   AND m.Customer_Type IS NOT DISTINCT FROM s.Customer_Type AND m.finregion_2016 IS NOT DISTINCT FROM s.finregion_2016
),
history AS (
  SELECT m.PnL_Group, m.PnL_Category, m.PnL_Line, m.PnL_Subline, m.Product_Period, m.Expirations,
         m.NumberOfPeriods, m.Company, m.Customer_Type, m.finregion_2016, m.Renewal_Month,
         s.uID, a.t, m.tot_expiration_units, m.tot_renewal_units,
         CASE WHEN m.tot_expiration_units > 0 THEN CAST(m.tot_renewal_units AS DOUBLE) / m.tot_expiration_units ELSE 0.0 END AS renewal_rate,
         m.hist_cnt
  FROM monthly m
  JOIN series s
    ON m.PnL_Group = s.PnL_Group AND m.PnL_Category = s.PnL_Category AND m.PnL_Line = s.PnL_Line
   AND m.PnL_Subline = s.PnL_Subline AND m.Product_Period = s.Product_Period AND m.Expirations = s.Expirations
   AND m.NumberOfPeriods = s.NumberOfPeriods AND m.Company = s.Company AND m.Customer_Type = s.Customer_Type
   AND m.finregion_2016 = s.finregion_2016
  JOIN axis a ON m.Renewal_Month = a.Renewal_Month
  WHERE m.historial_period = 1
),
starts AS (
  SELECT uID, MIN(t) AS first_t, MAX(hist_cnt) AS hist_cnt FROM history GROUP BY uID
),
dense AS (
  SELECT st.uID, a.t, strftime(a.Renewal_Month, '%Y-%m-%d') AS ds,
         COALESCE(h.renewal_rate, 0.0) AS renewal_rate, st.hist_cnt,
         COUNT(*) OVER (PARTITION BY st.uID) AS hist_cnt_v2,
         a.t - st.first_t + 1 AS i, a.act_max_t
  FROM starts st
  JOIN axis a ON a.t >= st.first_t AND a.t <= a.act_max_t
  LEFT JOIN history h ON h.uID = st.uID AND h.t = a.t
),
modelled AS (
  SELECT * FROM dense WHERE hist_cnt_v2 >= 10
),
fit_stats AS (
  SELECT uID, MAX(hist_cnt_v2) AS n, MAX(act_max_t) AS act_max_t,
         MAX(CASE WHEN i = 1 THEN renewal_rate END) AS y_first,
         MAX(CASE WHEN i = hist_cnt_v2 - 3 THEN renewal_rate END) AS y_fit_last,
         AVG(CASE WHEN i <= hist_cnt_v2 - 3 THEN renewal_rate END) AS y_fit_mean,
         MAX(CASE WHEN i = hist_cnt_v2 THEN renewal_rate END) AS y_last,
         AVG(renewal_rate) AS y_mean
  FROM modelled GROUP BY uID
),
standin_scores AS (
  SELECT f.uID, x.model,
         SQRT(AVG(POWER(d.renewal_rate - CASE x.model
              WHEN 'last' THEN f.y_fit_last
              WHEN 'mean' THEN f.y_fit_mean
              ELSE f.y_fit_last + (d.i - (f.n - 3)) * (f.y_fit_last - f.y_first) / (f.n - 3 - 1) END, 2))) AS rmse
  FROM fit_stats f
  JOIN modelled d ON d.uID = f.uID AND d.i > f.n - 3
  CROSS JOIN (VALUES ('drift'), ('last'), ('mean')) x(model)
  GROUP BY f.uID, x.model
),
standin_points AS (
  SELECT f.uID, x.model, CAST(f.act_max_t + h.h AS INTEGER) AS t,
         CASE x.model WHEN 'last' THEN f.y_last WHEN 'mean' THEN f.y_mean
              ELSE f.y_last + h.h * (f.y_last - f.y_first) / (f.n - 1) END AS prediction
  FROM fit_stats f
  CROSS JOIN (VALUES ('drift'), ('last'), ('mean')) x(model)
  CROSS JOIN (SELECT unnest(range(1, 13)) AS h) h
),
ranking AS (
  SELECT uID, model AS ModelName, rmse AS RMSE,
         CASE WHEN rmse IS NOT NULL AND NOT isnan(rmse) AND NOT isinf(rmse) THEN
           CAST(RANK() OVER (PARTITION BY uID, (rmse IS NOT NULL AND NOT isnan(rmse) AND NOT isinf(rmse))
                             ORDER BY round(rmse, 12), model) AS INTEGER) END AS model_rnk
  FROM standin_scores
),
trail_rates AS (
  SELECT uID, AVG(renewal_rate) AS mean_rate
  FROM dense WHERE t BETWEEN act_max_t - 5 AND act_max_t GROUP BY uID
),
forecast_points AS (
  SELECT p.uID, p.t, p.prediction, r.ModelName
  FROM standin_points p JOIN ranking r ON r.uID = p.uID AND r.ModelName = p.model AND r.model_rnk = 1
  UNION ALL
  SELECT tr.uID, a.t, tr.mean_rate AS prediction, CAST(NULL AS VARCHAR) AS ModelName
  FROM trail_rates tr
  JOIN axis a ON a.t BETWEEN a.act_max_t + 1 AND a.act_max_t + 12
  WHERE tr.uID NOT IN (SELECT uID FROM ranking WHERE model_rnk = 1)
),
published AS (
  SELECT m.PnL_Group, m.PnL_Category, m.PnL_Line, m.PnL_Subline, m.Product_Period, m.Expirations,
         m.NumberOfPeriods, m.Company, m.Customer_Type, m.finregion_2016, a.Renewal_Month, p.uID, p.ModelName,
         1 AS isPrimaryProduct, 0 AS isFreeRevenue,
         CASE WHEN p.prediction BETWEEN 0 AND 1 THEN p.prediction ELSE 0.0 END AS Renewal_rate,
         m.tot_expiration_units AS expiries,
         (CASE WHEN p.prediction BETWEEN 0 AND 1 THEN p.prediction ELSE 0.0 END) * m.tot_expiration_units AS Renewal,
         2024040 AS BudgetCase
  FROM forecast_points p
  JOIN axis a ON a.t = p.t
  JOIN monthly_ids m ON m.uID = p.uID AND m.Renewal_Month = a.Renewal_Month
)
