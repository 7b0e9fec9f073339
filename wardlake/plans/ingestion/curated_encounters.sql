SELECT encounter_id, patient_id, upper(encounter_type) AS encounter_type, encounter_date,
    provider_id, facility_id, chief_complaint, primary_diagnosis_code AS diagnosis_code,
    diagnosis_description, discharge_date, upper(encounter_status) AS status,
    created_at, updated_at, deleted_at
FROM current_encounters
