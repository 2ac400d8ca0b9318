-- uses: renewal_panel
SELECT uID, 'RMSE' AS kind, CAST(NULL AS INTEGER) AS t,
       CASE WHEN MAX(n) >= 15 THEN SQRT(AVG(POWER(renewal_rate - year_before, 2)) FILTER (i > n - 3)) END AS value
FROM (SELECT uID, i, hist_cnt_v2 AS n, renewal_rate, LAG(renewal_rate, 12) OVER (PARTITION BY uID ORDER BY t) AS year_before FROM modelled)
GROUP BY uID
UNION ALL
SELECT uID, 'point', CAST(t + 12 AS INTEGER), renewal_rate FROM modelled WHERE hist_cnt_v2 >= 15 AND t > act_max_t - 12
