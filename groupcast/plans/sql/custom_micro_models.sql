WITH features AS (
  SELECT PatientId, CAST(PatientId % 2 AS VARCHAR) AS partition_id,
         unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS feature,
         unnest([CAST(NumTimesPrg AS DOUBLE), Age + 10, PlGlcConc, BloodP, SkinThick, TwoHourSerIns, BMI, DiPedFunc]) AS value,
         row_no
  FROM (SELECT *, row_number() OVER () AS row_no FROM patient_features)
),
finite AS (SELECT * FROM features WHERE value IS NOT NULL AND isfinite(value)),
training AS (SELECT f.*, d.HasDiabetes AS class FROM finite f JOIN patient_diagnoses d USING (PatientId) WHERE d.HasDiabetes IN (0, 1) AND PatientId % 5 <> 0),
ranges AS (SELECT partition_id, feature, MIN(value) AS lo, CASE WHEN MAX(value) > MIN(value) THEN MAX(value) - MIN(value) ELSE 1 END AS span FROM training GROUP BY ALL),
means AS (SELECT partition_id, feature, class, AVG(value) AS mean FROM training GROUP BY ALL),
distances AS (
  SELECT f.partition_id, f.row_no, f.PatientId,
         SQRT(SUM(POWER((f.value - m.mean) / r.span, 2)) FILTER (m.class = 0)) AS distance_0,
         SQRT(SUM(POWER((f.value - m.mean) / r.span, 2)) FILTER (m.class = 1)) AS distance_1
  FROM finite f JOIN ranges r USING (partition_id, feature) JOIN means m USING (partition_id, feature)
  WHERE f.PatientId NOT IN (SELECT PatientId FROM patient_diagnoses WHERE HasDiabetes IN (0, 1))
  GROUP BY ALL
)
SELECT partition_id, PatientId, distance_0, distance_1 FROM distances WHERE distance_1 < distance_0
