SELECT year(encounter_date) AS encounter_year, quarter(encounter_date) AS encounter_quarter,
    month(encounter_date) AS encounter_month, encounter_type, count(*) AS total_encounters,
    count(DISTINCT patient_id) AS unique_patients,
    avg(discharge_date::DATE - admission_date::DATE) AS avg_length_of_stay,
    sum(e.total_charges)::DECIMAL(28, 2) AS total_charges,
    avg(e.total_charges) AS avg_charges_per_encounter
FROM current_encounters e GROUP BY ALL
