SELECT 'patient_changes' AS table_name, patient_id AS record_id, patient_id,
    last_name AS staged_value, COLUMNS('^_cdc') FROM (${stage_patients})
UNION ALL SELECT 'encounter_changes', encounter_id, patient_id, length_of_stay_days::VARCHAR,
    COLUMNS('^_cdc') FROM (${stage_encounters})
UNION ALL SELECT 'prescription_changes', prescription_id, patient_id, medication_name,
    COLUMNS('^_cdc') FROM (${stage_prescriptions})
UNION ALL SELECT 'lab_result_changes', lab_result_id, patient_id, is_abnormal::VARCHAR,
    COLUMNS('^_cdc') FROM (${stage_lab_results})
UNION ALL SELECT 'vital_sign_changes', vital_sign_id, patient_id, temp_status,
    COLUMNS('^_cdc') FROM (${stage_vital_signs})
