SELECT 'patients_fact' AS table_name, count(*) AS row_count FROM current_patients
UNION ALL SELECT 'encounters_fact', count(*) FROM current_encounters
UNION ALL SELECT 'prescriptions_fact', count(*) FROM current_prescriptions
UNION ALL SELECT 'lab_results_fact', count(*) FROM current_labs
UNION ALL SELECT 'vital_signs_fact', count(*) FROM current_vitals
