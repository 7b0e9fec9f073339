SELECT patient_id, first_name || ' ' || last_name AS patient_name, date_of_birth,
    2024 - year(date_of_birth) AS age, gender, total_encounters,
    (SELECT count(*) FROM current_labs l WHERE l.patient_id = p.patient_id) AS total_lab_tests,
    last_visit_date, DATE '2024-01-30' - last_visit_date::DATE AS days_since_last_visit
FROM current_patients p, LATERAL (
    SELECT count(*) AS total_encounters, max(encounter_date) AS last_visit_date
    FROM current_encounters e WHERE e.patient_id = p.patient_id
)
