WITH used AS (
    SELECT year(date_of_birth) AS born, gender, city, state, left(zip_code, 3) AS zip3
    FROM current_patients WHERE deleted_at IS NULL
), classes(release_mode, class_size) AS (
    SELECT 'standard', count(*) FROM used GROUP BY born, gender, city, state, zip3
    UNION ALL
    SELECT 'strict', count(*) FROM used GROUP BY if(born <= 1934, 0, born), gender, state, zip3
)
SELECT release_mode, class_size, count(*) AS class_count, class_size * count(*) AS patient_count,
    100 * sum(class_size * count(*)) OVER (PARTITION BY release_mode ORDER BY class_size)
        / (SELECT count(*) FROM used) AS cumulative_pct
FROM classes GROUP BY 1, 2
