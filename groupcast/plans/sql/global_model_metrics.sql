SELECT COUNT(*) AS partitions, CAST(SUM(num_rows) AS BIGINT) AS rows, AVG(mae) AS mae_mean, AVG(mse) AS mse_mean, AVG(r2) AS r2_mean,
       SUM(mae * num_rows) / SUM(num_rows) AS mae_weighted, SUM(mse * num_rows) / SUM(num_rows) AS mse_weighted
FROM (SELECT partition_id, COUNT(*) AS num_rows, AVG(abs(HasDiabetes - p)) AS mae, AVG((HasDiabetes - p) * (HasDiabetes - p)) AS mse,
         CASE WHEN COUNT(*) < 2 THEN NULL
              WHEN var_pop(HasDiabetes) = 0 THEN CASE WHEN AVG((HasDiabetes - p) * (HasDiabetes - p)) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - AVG((HasDiabetes - p) * (HasDiabetes - p)) / var_pop(HasDiabetes) END AS r2
  FROM (SELECT h.partition_id, h.HasDiabetes, CASE WHEN h.PlGlcConc > m.threshold THEN 1 ELSE 0 END AS p
        FROM (SELECT * REPLACE (Age + 10 AS Age), CAST(PatientId % 2 AS VARCHAR) AS partition_id FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL AND PatientId % 5 = 0) h JOIN (SELECT partition_id, 'threshold-v1' AS model_version, COUNT(*) AS num_rows, AVG(PlGlcConc) AS threshold, '{"num_rows":' || COUNT(*) || ',"hyper_parameters":{}}' AS partition_metadata FROM (SELECT * REPLACE (Age + 10 AS Age), CAST(PatientId % 2 AS VARCHAR) AS partition_id FROM (SELECT f.PatientId, f.NumTimesPrg, f.PlGlcConc, f.BloodP, f.SkinThick, f.TwoHourSerIns, f.BMI, f.DiPedFunc, f.Age, d.HasDiabetes FROM patient_features f JOIN patient_diagnoses d ON f.PatientId = d.PatientId) WHERE HasDiabetes IS NOT NULL AND PatientId % 5 <> 0) GROUP BY partition_id) m ON m.partition_id = h.partition_id)
  GROUP BY partition_id)
