SELECT provider_id, count(DISTINCT patient_id) AS unique_patients_seen,
    count(*) AS total_encounters,
    avg(date_diff('minute', encounter_date, discharge_date)) AS avg_encounter_duration_min,
    count(*) FILTER (upper(encounter_status) = 'ADMITTED') AS admissions,
    100 * admissions / total_encounters AS admission_rate_pct
FROM current_encounters
WHERE provider_id IS NOT NULL AND encounter_date >= TIMESTAMP '2023-10-30'
GROUP BY provider_id ORDER BY unique_patients_seen DESC, provider_id LIMIT 50
