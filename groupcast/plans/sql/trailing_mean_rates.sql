-- uses: renewal_panel
SELECT uID, mean_rate, CASE WHEN mean_rate BETWEEN 0 AND 1 THEN mean_rate ELSE 0.0 END AS valid_rate FROM trail_rates
