SELECT date_trunc('hour', encounter_date) AS census_hour, count(DISTINCT encounter_id) AS ed_visits,
    count(DISTINCT patient_id) AS unique_patients
FROM encounter_changes
WHERE _cdc_operation = 'INSERT' AND upper(encounter_type) = 'EMERGENCY'
    AND encounter_date IS NOT NULL
GROUP BY ALL
