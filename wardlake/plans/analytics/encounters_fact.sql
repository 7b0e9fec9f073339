SELECT encounter_id, patient_id, encounter_type, encounter_date, facility_id, provider_id,
    primary_diagnosis_code, encounter_status, admission_date, discharge_date, total_charges,
    year(encounter_date) AS encounter_year, quarter(encounter_date) AS encounter_quarter,
    month(encounter_date) AS encounter_month, dayofweek(encounter_date) AS encounter_day_of_week,
    discharge_date::DATE - admission_date::DATE AS length_of_stay_days,
    TIMESTAMP '2024-01-30 23:59:00' AS created_at
FROM current_encounters
