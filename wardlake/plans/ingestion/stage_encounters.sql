SELECT encounter_id, patient_id, encounter_type, encounter_date, facility_id, provider_id,
    primary_diagnosis_code, secondary_diagnosis_codes, encounter_status, admission_date,
    discharge_date, total_charges,
    discharge_date::DATE - admission_date::DATE AS length_of_stay_days,
    TIMESTAMP '2024-01-30 23:59:00' AS processed_timestamp, _cdc_timestamp, _cdc_operation, _cdc_seq
FROM encounter_changes WHERE _cdc_operation IN ('INSERT', 'UPDATE')
