-- uses: renewal_panel
SELECT uID, ModelName, RMSE, model_rnk FROM ranking
