SELECT patient_id, upper(trim(first_name, ' ')) AS first_name,
    upper(trim(last_name, ' ')) AS last_name, date_of_birth,
    2024 - year(date_of_birth) AS current_age,
    CASE WHEN current_age < 18 THEN 'Pediatric' WHEN current_age <= 64 THEN 'Adult'
        WHEN current_age >= 65 THEN 'Senior' END AS age_group,
    upper(gender) AS gender, upper(state) AS state, lower(trim(email, ' ')) AS email, phone,
    TIMESTAMP '2024-01-30 23:59:00' AS created_at
FROM current_patients
