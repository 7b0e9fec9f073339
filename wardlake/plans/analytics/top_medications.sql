SELECT upper(trim(medication_name, ' ')) AS medication_name, medication_code,
    count(DISTINCT patient_id) AS unique_patients, count(*) AS total_prescriptions,
    avg(end_date - start_date) AS avg_treatment_days
FROM current_prescriptions WHERE status = 'ACTIVE'
GROUP BY 1, 2 ORDER BY total_prescriptions DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 100
