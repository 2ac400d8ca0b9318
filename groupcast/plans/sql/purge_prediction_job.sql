SELECT * FROM prediction_log WHERE job_id <> 'cli'
