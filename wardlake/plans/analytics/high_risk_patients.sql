SELECT *, 'Multiple abnormal lab results' AS risk_factor
FROM (${patient_360})
WHERE abnormal_lab_tests >= 5 OR avg_systolic_bp > 140 OR avg_diastolic_bp > 90 OR avg_bmi > 30
