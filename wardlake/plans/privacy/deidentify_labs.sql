SELECT sha256('demo-key' || lab_result_id) AS lab_result_hash_id,
    sha256('demo-key' || encounter_id) AS encounter_hash_id,
    sha256('demo-key' || patient_id) AS patient_hash_id,
    test_code, test_name, result_value, result_unit, reference_range, abnormal_flag,
    test_date::DATE - min(test_date::DATE) OVER () AS days_since_cohort_start,
    result_date::DATE - test_date::DATE AS days_to_result,
    sha256('demo-key' || provider_id) AS provider_hash_id
FROM (${curated_lab_results}) WHERE deleted_at IS NULL
