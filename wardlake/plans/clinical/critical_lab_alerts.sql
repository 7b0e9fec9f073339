SELECT lab_result_id, patient_id, first_name || ' ' || last_name AS patient_name, phone, test_name,
    result_value, result_unit, reference_range, test_date,
    date_diff('hour', date_trunc('hour', test_date), TIMESTAMP '2024-01-30 23:00:00') AS hours_ago,
    'CRITICAL' AS alert_level
FROM current_labs JOIN current_patients USING (patient_id)
WHERE upper(abnormal_flag) = 'CRITICAL' AND test_date >= TIMESTAMP '2024-01-29 23:59:00'
