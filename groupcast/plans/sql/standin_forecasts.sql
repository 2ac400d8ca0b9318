-- uses: renewal_panel
SELECT uID, model, 'RMSE' AS kind, CAST(NULL AS INTEGER) AS step, rmse AS value FROM standin_scores
UNION ALL
SELECT uID, model, 'point' AS kind, t AS step, prediction AS value FROM standin_points
