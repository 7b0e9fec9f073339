SELECT lab_result_id, encounter_id, patient_id, test_code, test_name, result_value, result_unit,
    reference_range,
    CASE upper(abnormal_flag) WHEN 'H' THEN 'HIGH' WHEN 'L' THEN 'LOW' WHEN 'NORMAL' THEN NULL
        ELSE upper(abnormal_flag) END AS abnormal_flag,
    test_date, result_date, ordering_provider_id AS provider_id, created_at, updated_at, deleted_at
FROM current_labs
