WITH rows AS (
  SELECT CAST(PatientId % 2 AS VARCHAR) AS partition_id,
         PatientId IN (SELECT PatientId FROM patient_diagnoses WHERE HasDiabetes IN (0, 1)) AS known,
         unnest(['NumTimesPrg', 'Age', 'PlGlcConc', 'BloodP', 'SkinThick', 'TwoHourSerIns', 'BMI', 'DiPedFunc']) AS feature,
         unnest([CAST(NumTimesPrg AS DOUBLE), Age, PlGlcConc, BloodP, SkinThick, TwoHourSerIns, BMI, DiPedFunc]) AS value
  FROM patient_features
),
shares AS (
  SELECT *, COUNT(*) FILTER (known) OVER upto / NULLIF(COUNT(*) FILTER (known) OVER everything, 0)
            - COUNT(*) FILTER (NOT known) OVER upto / NULLIF(COUNT(*) FILTER (NOT known) OVER everything, 0) AS gap
  FROM rows WHERE value IS NOT NULL AND NOT isnan(value)
  WINDOW everything AS (PARTITION BY partition_id, feature),
         upto AS (PARTITION BY partition_id, feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.partition_id, r.feature, COUNT(s.value) FILTER (s.known) AS known_rows, COUNT(s.value) FILTER (NOT s.known) AS new_rows,
       AVG(s.value) FILTER (s.known) AS known_mean, AVG(s.value) FILTER (NOT s.known) AS new_mean, MAX(abs(s.gap)) AS drift
FROM (SELECT DISTINCT partition_id, feature FROM rows) r LEFT JOIN shares s USING (partition_id, feature)
GROUP BY r.partition_id, r.feature
