SELECT prescription_id, patient_id, encounter_id,
    upper(trim(medication_name, ' ')) AS medication_name, medication_code, dosage, frequency,
    start_date, end_date, end_date - start_date AS treatment_duration_days,
    prescribing_provider_id, pharmacy_id, refills_remaining, status,
    TIMESTAMP '2024-01-30 23:59:00' AS created_at
FROM current_prescriptions
