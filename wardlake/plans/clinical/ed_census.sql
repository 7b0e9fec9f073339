SELECT date_trunc('hour', encounter_date) AS census_hour, count(*) AS ed_visits,
    count(DISTINCT patient_id) AS unique_patients,
    avg(date_diff('minute', encounter_date, discharge_date)) AS avg_length_of_stay_minutes
FROM current_encounters
WHERE upper(encounter_type) = 'EMERGENCY' AND encounter_date >= TIMESTAMP '2024-01-29 23:59:00'
GROUP BY ALL
