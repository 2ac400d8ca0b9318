-- uses: renewal_panel
SELECT uID, CAST(t AS INTEGER) AS t, CAST(round(renewal_rate, 3) AS DECIMAL(7,3)) AS rate
FROM modelled
WHERE uID NOT IN (SELECT uID FROM modelled WHERE abs(round(renewal_rate, 3)) >= 10000)
