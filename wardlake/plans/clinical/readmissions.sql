SELECT p.patient_id, first_name || ' ' || last_name AS patient_name,
    2024 - year(date_of_birth) AS age,
    stay.encounter_id AS initial_encounter_id, visit.encounter_id AS readmit_encounter_id,
    stay.discharge_date AS initial_discharge, visit.encounter_date AS readmit_date,
    visit.encounter_date::DATE - stay.discharge_date::DATE AS days_to_readmit,
    stay.primary_diagnosis_code AS initial_diagnosis,
    visit.primary_diagnosis_code AS readmit_diagnosis
FROM current_patients p
JOIN current_encounters stay ON stay.patient_id = p.patient_id
JOIN current_encounters visit ON visit.patient_id = p.patient_id
WHERE upper(stay.encounter_status) = 'DISCHARGED'
    AND upper(stay.encounter_type) IN ('INPATIENT', 'EMERGENCY')
    AND stay.discharge_date >= TIMESTAMP '2023-07-30'
    AND visit.encounter_date > stay.discharge_date AND days_to_readmit <= 30
