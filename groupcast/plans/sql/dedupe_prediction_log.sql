SELECT DISTINCT * FROM prediction_log
