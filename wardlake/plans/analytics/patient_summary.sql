SELECT patient_id, upper(trim(first_name, ' ')) AS first_name,
    upper(trim(last_name, ' ')) AS last_name, date_of_birth, 2024 - year(date_of_birth) AS age,
    upper(gender) AS gender, upper(state) AS state, visits.total_encounters,
    (SELECT count(*) FROM current_prescriptions r WHERE r.patient_id = p.patient_id)
        AS total_prescriptions,
    (SELECT count(*) FROM current_labs l WHERE l.patient_id = p.patient_id) AS total_lab_results,
    visits.last_encounter_date, visits.lifetime_charges,
    TIMESTAMP '2024-01-30 23:59:00' AS summary_updated_at
FROM current_patients p, LATERAL (
    SELECT count(*) AS total_encounters, max(encounter_date) AS last_encounter_date,
        sum(total_charges)::DECIMAL(28, 2) AS lifetime_charges
    FROM current_encounters e WHERE e.patient_id = p.patient_id
) visits
