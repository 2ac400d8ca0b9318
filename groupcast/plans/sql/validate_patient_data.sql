SELECT PatientId, reason FROM (
  SELECT d.PatientId,
         CASE WHEN d.HasDiabetes IS NULL THEN 'label_missing'
              WHEN d.HasDiabetes NOT IN (0, 1) THEN 'label_invalid'
              WHEN d.PatientId NOT IN (SELECT PatientId FROM patient_features) THEN 'no_features' END AS reason
  FROM patient_diagnoses d) WHERE reason IS NOT NULL
