SELECT Renewal_Month, COUNT(*) AS lines,
       CAST(SUM(CASE WHEN loaded_at >= CAST(date_trunc('month', Renewal_Month) + INTERVAL 2 MONTH AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       CAST(COALESCE(SUM(CASE WHEN loaded_at >= CAST(date_trunc('month', Renewal_Month) + INTERVAL 2 MONTH AS TIMESTAMP) THEN expiration_units END), 0) AS BIGINT) AS late_expiration_units,
       SUM(CASE WHEN loaded_at >= CAST(date_trunc('month', Renewal_Month) + INTERVAL 2 MONTH AS TIMESTAMP) THEN 1 ELSE 0 END) / COUNT(*) AS late_share
FROM renewal_records WHERE Renewal_Month IS NOT NULL GROUP BY Renewal_Month
