SELECT patient_id,
    row_number() OVER (
        PARTITION BY patient_id ORDER BY encounter_date DESC NULLS LAST, encounter_id) AS recency,
    encounter_id, upper(encounter_type) AS encounter_type, encounter_date, chief_complaint,
    primary_diagnosis_code AS diagnosis_code, diagnosis_description,
    upper(encounter_status) AS status
FROM current_encounters WHERE patient_id IS NOT NULL QUALIFY recency <= 10
