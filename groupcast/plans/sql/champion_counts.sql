-- uses: renewal_panel
SELECT ModelName AS modelname, COUNT(*) AS rec_cnt FROM ranking WHERE model_rnk = 1 GROUP BY 1
