SELECT f.PatientId, CAST(f.PatientId % 2 AS VARCHAR) AS partition_id, m.threshold
FROM patient_features f LEFT JOIN (SELECT partition_id, 'threshold-v1' AS model_version, COUNT(*) AS num_rows, AVG(PlGlcConc) AS threshold, '{"num_rows":' || COUNT(*) || ',"hyper_parameters":{}}' AS partition_metadata FROM (SELECT * REPLACE (Age + 10 AS Age), CAST(PatientId % 2 AS VARCHAR) AS partition_id FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL AND PatientId % 5 <> 0) GROUP BY partition_id) m ON m.partition_id = CAST(f.PatientId % 2 AS VARCHAR)
