SELECT CASE WHEN age < 18 THEN '0-17' WHEN age <= 44 THEN '18-44' WHEN age <= 64 THEN '45-64'
        WHEN age >= 65 THEN '65+' END AS age_group,
    gender, count(DISTINCT patient_id) AS total_patients,
    count(DISTINCT patient_id) FILTER (primary_diagnosis_code LIKE 'E11%') AS diabetes_count,
    count(DISTINCT patient_id) FILTER (primary_diagnosis_code LIKE 'I10%') AS hypertension_count,
    count(DISTINCT patient_id) FILTER (primary_diagnosis_code LIKE 'J44%') AS copd_count,
    100 * diabetes_count / total_patients AS diabetes_prevalence_pct
FROM (SELECT *, 2024 - year(date_of_birth) AS age FROM current_patients WHERE deleted_at IS NULL)
LEFT JOIN current_encounters USING (patient_id)
GROUP BY 1, 2
