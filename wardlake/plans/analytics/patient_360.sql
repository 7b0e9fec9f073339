SELECT patient_id, upper(trim(first_name, ' ')) AS first_name,
    upper(trim(last_name, ' ')) AS last_name, 2024 - year(date_of_birth) AS current_age,
    CASE WHEN current_age < 18 THEN 'Pediatric' WHEN current_age <= 64 THEN 'Adult'
        WHEN current_age >= 65 THEN 'Senior' END AS age_group,
    upper(gender) AS gender, upper(state) AS state, visits.*, drugs.*, tests.*, readings.*
FROM current_patients p, LATERAL (
    SELECT count(*) AS total_encounters,
        count(*) FILTER (encounter_date >= TIMESTAMP '2023-01-30') AS encounters_last_year,
        max(encounter_date) AS last_encounter_date,
        sum(total_charges)::DECIMAL(28, 2) AS lifetime_total_charges
    FROM current_encounters e WHERE e.patient_id = p.patient_id
) visits, LATERAL (
    SELECT count(*) AS total_prescriptions
    FROM current_prescriptions r WHERE r.patient_id = p.patient_id
) drugs, LATERAL (
    SELECT count(*) AS total_lab_tests,
        count(*) FILTER (abnormal_flag IN ('H', 'L', 'A')) AS abnormal_lab_tests
    FROM current_labs l WHERE l.patient_id = p.patient_id
) tests, LATERAL (
    SELECT avg(bmi) AS avg_bmi, avg(blood_pressure_systolic) AS avg_systolic_bp,
        avg(blood_pressure_diastolic) AS avg_diastolic_bp
    FROM current_vitals v WHERE v.patient_id = p.patient_id
) readings
