WITH visits AS (
    SELECT patient_id, encounter_date::DATE - min(encounter_date::DATE) OVER () AS visit_day
    FROM current_encounters WHERE deleted_at IS NULL
)
SELECT sha256('demo-key' || patient_id) AS patient_hash_id, year(date_of_birth) AS birth_year,
    if(2024 - birth_year >= 90, '90+', (2024 - birth_year)::VARCHAR) AS age_group,
    gender, city, state, left(zip_code, 3) || '**' AS zip3, total_encounters,
    (SELECT count(*) FROM current_labs l WHERE l.patient_id = p.patient_id AND l.deleted_at IS NULL)
        AS total_lab_tests,
    first_encounter_day, last_encounter_day
FROM current_patients p, LATERAL (
    SELECT count(*) AS total_encounters, min(visit_day) AS first_encounter_day,
        max(visit_day) AS last_encounter_day
    FROM visits WHERE visits.patient_id = p.patient_id
)
WHERE deleted_at IS NULL
