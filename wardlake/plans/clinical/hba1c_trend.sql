SELECT * REPLACE (if(abs(slope_per_year) < 1e-9, 0, slope_per_year) AS slope_per_year)
FROM (
    SELECT patient_id, count(*) AS reading_count,
        min(test_date) AS first_test_date, max(test_date) AS last_test_date,
        first(hba1c ORDER BY test_date, lab_result_id) AS first_hba1c,
        last(hba1c ORDER BY test_date, lab_result_id) AS last_hba1c,
        365 * regr_slope(hba1c, test_date::DATE - DATE '2024-01-01') AS slope_per_year
    FROM (${hba1c_readings})
    WHERE test_date IS NOT NULL AND patient_id IN (SELECT patient_id FROM current_patients)
        AND patient_id IN (
            SELECT patient_id FROM current_encounters WHERE primary_diagnosis_code LIKE 'E11%')
    GROUP BY ALL HAVING count(DISTINCT test_date::DATE) >= 2
)
