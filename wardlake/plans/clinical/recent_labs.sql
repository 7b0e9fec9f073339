SELECT patient_id,
    row_number() OVER (
        PARTITION BY patient_id ORDER BY test_date DESC NULLS LAST, lab_result_id) AS recency,
    lab_result_id, test_date, test_name, result_value, result_unit, reference_range, abnormal_flag,
    CASE abnormal_flag WHEN 'HIGH' THEN 'Above Normal' WHEN 'LOW' THEN 'Below Normal'
        WHEN 'CRITICAL' THEN 'Critical' ELSE 'Normal' END AS result_status
FROM (${curated_lab_results}) WHERE patient_id IS NOT NULL QUALIFY recency <= 20
