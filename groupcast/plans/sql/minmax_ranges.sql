SELECT partition_id, feature, CAST(feature_no AS INTEGER) AS feature_no, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT partition_id, f.feature, f.feature_no, f.v FROM (SELECT * REPLACE (Age + 10 AS Age), CAST(PatientId % 2 AS VARCHAR) AS partition_id FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL AND PatientId % 5 <> 0),
      LATERAL (SELECT unnest(['NumTimesPrg', 'Age', 'PlGlcConc', 'BloodP', 'SkinThick', 'TwoHourSerIns', 'BMI', 'DiPedFunc']) AS feature,
                      unnest(range(1, 9)) AS feature_no,
                      unnest([CAST(NumTimesPrg AS DOUBLE), Age, PlGlcConc, BloodP, SkinThick, TwoHourSerIns, BMI, DiPedFunc]) AS v) f)
GROUP BY ALL
