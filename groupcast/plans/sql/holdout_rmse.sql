-- uses: renewal_panel
SELECT uID, ModelName, RMSE FROM ranking
