WITH records(table_name, record_id, patient_id, encounter_id) AS (
    SELECT 'encounter_changes', encounter_id, patient_id, encounter_id FROM current_encounters
    UNION ALL SELECT 'prescription_changes', prescription_id, patient_id, encounter_id
    FROM current_prescriptions
    UNION ALL SELECT 'lab_result_changes', lab_result_id, patient_id, encounter_id FROM current_labs
    UNION ALL SELECT 'vital_sign_changes', vital_sign_id, patient_id, encounter_id
    FROM current_vitals
), children AS (
    FROM unnest(['encounter_changes', 'prescription_changes', 'lab_result_changes',
        'vital_sign_changes']) logs(table_name)
    LEFT JOIN records USING (table_name)
)
SELECT table_name, 'patient_id' AS column_name, count(record_id) AS row_count,
    count(record_id) FILTER (c.patient_id IS NULL) AS null_refs,
    count(c.patient_id) FILTER (p.patient_id IS NULL) AS unknown_refs,
    0::BIGINT AS other_patient_refs
FROM children c LEFT JOIN current_patients p ON p.patient_id = c.patient_id GROUP BY 1
UNION ALL
SELECT table_name, 'encounter_id', count(record_id),
    count(record_id) FILTER (c.encounter_id IS NULL),
    count(c.encounter_id) FILTER (e.encounter_id IS NULL),
    count(*) FILTER (c.patient_id <> e.patient_id)
FROM children c LEFT JOIN current_encounters e ON e.encounter_id = c.encounter_id
WHERE table_name <> 'encounter_changes' GROUP BY 1
