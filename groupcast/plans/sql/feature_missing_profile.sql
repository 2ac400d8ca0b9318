SELECT partition_id, feature, COUNT(*) AS rows, CAST(SUM(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls,
       CAST(SUM(CASE WHEN v = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zeros, SUM(CASE WHEN v = 0 THEN 1 ELSE 0 END) / COUNT(*) AS zero_share
FROM (SELECT CAST(PatientId % 2 AS VARCHAR) AS partition_id, f.feature, f.v
      FROM patient_features,
      LATERAL (SELECT unnest(['NumTimesPrg', 'Age', 'PlGlcConc', 'BloodP', 'SkinThick', 'TwoHourSerIns', 'BMI', 'DiPedFunc']) AS feature,
                      unnest([CAST(NumTimesPrg AS DOUBLE), Age, PlGlcConc, BloodP, SkinThick, TwoHourSerIns, BMI, DiPedFunc]) AS v) f)
GROUP BY ALL
