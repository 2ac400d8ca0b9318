-- uses: renewal_panel
SELECT * FROM (
  SELECT uID, Renewal_Month, tot_expiration_units, tot_renewal_units, renewal_rate,
         CASE WHEN tot_expiration_units <= 0 THEN 'no_expirations'
              WHEN renewal_rate IS NULL THEN 'rate_null'
              WHEN renewal_rate > 1 THEN 'rate_above_1'
              WHEN renewal_rate < 0 THEN 'rate_below_0' END AS issue
  FROM history) WHERE issue IS NOT NULL
