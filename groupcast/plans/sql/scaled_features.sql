SELECT t.PatientId, t.partition_id, t.HasDiabetes,
       (t.NumTimesPrg - r.min_NumTimesPrg) / CASE WHEN r.max_NumTimesPrg > r.min_NumTimesPrg THEN r.max_NumTimesPrg - r.min_NumTimesPrg ELSE 1 END AS NumTimesPrg,
       (t.Age - r.min_Age) / CASE WHEN r.max_Age > r.min_Age THEN r.max_Age - r.min_Age ELSE 1 END AS Age,
       (t.PlGlcConc - r.min_PlGlcConc) / CASE WHEN r.max_PlGlcConc > r.min_PlGlcConc THEN r.max_PlGlcConc - r.min_PlGlcConc ELSE 1 END AS PlGlcConc,
       (t.BloodP - r.min_BloodP) / CASE WHEN r.max_BloodP > r.min_BloodP THEN r.max_BloodP - r.min_BloodP ELSE 1 END AS BloodP,
       (t.SkinThick - r.min_SkinThick) / CASE WHEN r.max_SkinThick > r.min_SkinThick THEN r.max_SkinThick - r.min_SkinThick ELSE 1 END AS SkinThick,
       (t.TwoHourSerIns - r.min_TwoHourSerIns) / CASE WHEN r.max_TwoHourSerIns > r.min_TwoHourSerIns THEN r.max_TwoHourSerIns - r.min_TwoHourSerIns ELSE 1 END AS TwoHourSerIns,
       (t.BMI - r.min_BMI) / CASE WHEN r.max_BMI > r.min_BMI THEN r.max_BMI - r.min_BMI ELSE 1 END AS BMI,
       (t.DiPedFunc - r.min_DiPedFunc) / CASE WHEN r.max_DiPedFunc > r.min_DiPedFunc THEN r.max_DiPedFunc - r.min_DiPedFunc ELSE 1 END AS DiPedFunc
FROM (SELECT * REPLACE (Age + 10 AS Age), CAST(PatientId % 2 AS VARCHAR) AS partition_id FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL) t
LEFT JOIN (SELECT partition_id,
        CAST(MIN(NumTimesPrg) AS DOUBLE) AS min_NumTimesPrg, CAST(MAX(NumTimesPrg) AS DOUBLE) AS max_NumTimesPrg,
        CAST(MIN(Age) AS DOUBLE) AS min_Age, CAST(MAX(Age) AS DOUBLE) AS max_Age,
        CAST(MIN(PlGlcConc) AS DOUBLE) AS min_PlGlcConc, CAST(MAX(PlGlcConc) AS DOUBLE) AS max_PlGlcConc,
        CAST(MIN(BloodP) AS DOUBLE) AS min_BloodP, CAST(MAX(BloodP) AS DOUBLE) AS max_BloodP,
        CAST(MIN(SkinThick) AS DOUBLE) AS min_SkinThick, CAST(MAX(SkinThick) AS DOUBLE) AS max_SkinThick,
        CAST(MIN(TwoHourSerIns) AS DOUBLE) AS min_TwoHourSerIns, CAST(MAX(TwoHourSerIns) AS DOUBLE) AS max_TwoHourSerIns,
        CAST(MIN(BMI) AS DOUBLE) AS min_BMI, CAST(MAX(BMI) AS DOUBLE) AS max_BMI,
        CAST(MIN(DiPedFunc) AS DOUBLE) AS min_DiPedFunc, CAST(MAX(DiPedFunc) AS DOUBLE) AS max_DiPedFunc
      FROM (SELECT * REPLACE (Age + 10 AS Age), CAST(PatientId % 2 AS VARCHAR) AS partition_id FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL AND PatientId % 5 <> 0) GROUP BY partition_id) r ON r.partition_id = t.partition_id
