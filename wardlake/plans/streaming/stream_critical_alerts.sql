SELECT DISTINCT lab_result_id, patient_id, first_name || ' ' || last_name AS patient_name, phone,
    test_name, result_value, result_unit, reference_range, test_date, 'CRITICAL' AS alert_level
FROM lab_result_changes l JOIN current_patients USING (patient_id)
WHERE l._cdc_operation IN ('INSERT', 'UPDATE') AND upper(abnormal_flag) = 'CRITICAL'
    AND test_date >= l._cdc_timestamp - INTERVAL 24 HOUR
