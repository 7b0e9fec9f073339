SELECT 'patient_changes' AS table_name, patient_id AS record_id, * FROM patient_changes
UNION ALL BY NAME
SELECT 'encounter_changes' AS table_name, encounter_id AS record_id, * FROM encounter_changes
UNION ALL BY NAME
SELECT 'prescription_changes' AS table_name, prescription_id AS record_id, *
FROM prescription_changes
UNION ALL BY NAME
SELECT 'lab_result_changes' AS table_name, lab_result_id AS record_id, * FROM lab_result_changes
UNION ALL BY NAME
SELECT 'vital_sign_changes' AS table_name, vital_sign_id AS record_id, * FROM vital_sign_changes
