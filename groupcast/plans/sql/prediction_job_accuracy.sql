WITH labels AS (
  SELECT DISTINCT PatientId, HasDiabetes AS label FROM patient_diagnoses WHERE HasDiabetes IN (0, 1)
), answers AS (
  SELECT job_id, PatientId, max(HasDiabetes) AS answer, count(DISTINCT HasDiabetes) > 1 AS conflict
  FROM prediction_log GROUP BY job_id, PatientId
), compared AS (
  SELECT job_id, CAST(PatientId % 2 AS VARCHAR) AS partition_id, answer, conflict, CASE WHEN NOT conflict THEN label END AS label
  FROM answers LEFT JOIN labels USING (PatientId)
)
SELECT job_id, partition_id, count(*) AS patients, count(*) FILTER (conflict) AS conflicts, count(label) AS labelled,
  count(*) FILTER (answer = 1 AND label = 1) AS true_positives,
  count(*) FILTER (answer = 1 AND label = 0) AS false_positives,
  count(*) FILTER (answer <> 1 AND label = 1) AS false_negatives,
  count(*) FILTER (answer <> 1 AND label = 0) AS true_negatives,
  count(*) FILTER (answer = label) / nullif(count(label), 0) AS accuracy
FROM compared GROUP BY job_id, partition_id
