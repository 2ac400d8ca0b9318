SELECT CAST(PatientId % 2 AS VARCHAR) AS partition_id, CASE WHEN PatientId % 5 = 0 THEN 'holdout' ELSE 'train' END AS split,
       COUNT(*) AS rows, CAST(SUM(CASE WHEN HasDiabetes = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       SUM(CASE WHEN HasDiabetes = 1 THEN 1 ELSE 0 END) / COUNT(*) AS positive_share
FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL GROUP BY ALL
