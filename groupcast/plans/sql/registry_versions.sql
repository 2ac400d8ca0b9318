WITH latest AS (
  SELECT * FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY partition_id, model_version ORDER BY written_at DESC, num_rows DESC) = 1
)
SELECT model_version, count(*) AS partitions, CAST(sum(num_rows) AS BIGINT) AS training_rows, max(written_at) AS written_at
FROM latest GROUP BY model_version
