SELECT lab_result_id, patient_id, encounter_id, upper(trim(test_name, ' ')) AS test_name, test_code,
    result_value, result_unit, reference_range, abnormal_flag, result_date, ordering_provider_id,
    lab_facility_id, coalesce(abnormal_flag IN ('H', 'L', 'A'), false) AS is_abnormal,
    year(result_date) AS result_year, quarter(result_date) AS result_quarter,
    TIMESTAMP '2024-01-30 23:59:00' AS created_at
FROM current_labs
