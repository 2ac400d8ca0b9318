-- uses: renewal_panel
SELECT d.uID, h.first_month, h.last_month, h.observed_months, d.filled_months,
       d.filled_months - h.observed_months AS gap_months, h.zero_expiry_months, h.rate_above_1_months,
       d.mean_rate, d.filled_months >= 10 AS gated
FROM (SELECT uID, MAX(hist_cnt_v2) AS filled_months, AVG(renewal_rate) AS mean_rate FROM dense GROUP BY uID) d
JOIN (SELECT uID, MIN(Renewal_Month) AS first_month, MAX(Renewal_Month) AS last_month, COUNT(*) AS observed_months,
             SUM(CASE WHEN tot_expiration_units <= 0 THEN 1 ELSE 0 END) AS zero_expiry_months,
             SUM(CASE WHEN renewal_rate > 1 THEN 1 ELSE 0 END) AS rate_above_1_months
      FROM history GROUP BY uID) h ON h.uID = d.uID
