SELECT p.patient_id, first_name || ' ' || last_name AS patient_name,
    2024 - year(date_of_birth) AS age, gender, count(DISTINCT e.encounter_id) AS encounter_count,
    round(avg(hba1c), 6) AS avg_hba1c, max(encounter_date) AS last_visit
FROM current_patients p
JOIN current_encounters e ON e.patient_id = p.patient_id
LEFT JOIN (${hba1c_readings}) l ON l.encounter_id = e.encounter_id
WHERE primary_diagnosis_code LIKE 'E11%' AND encounter_date >= TIMESTAMP '2022-01-30'
GROUP BY ALL HAVING avg_hba1c > 7.0 ORDER BY avg_hba1c DESC, p.patient_id LIMIT 100
