SELECT PatientId, MAX(has_f) = 1 AS has_features, COUNT(HasDiabetes) > 0 AS has_label,
       COALESCE(MIN(HasDiabetes) < MAX(HasDiabetes), false) AS label_conflict
FROM (SELECT PatientId, 1 AS has_f, CAST(NULL AS INTEGER) AS HasDiabetes FROM patient_features
      UNION ALL SELECT PatientId, 0, HasDiabetes FROM patient_diagnoses)
GROUP BY PatientId
