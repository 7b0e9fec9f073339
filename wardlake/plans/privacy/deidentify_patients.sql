SELECT sha256('demo-key' || patient_id) AS patient_hash_id,
    if(first_name IS NULL, NULL, '[REDACTED]') AS first_name_redacted,
    if(last_name IS NULL, NULL, '[REDACTED]') AS last_name_redacted,
    year(date_of_birth) AS birth_year,
    if(2024 - birth_year >= 90, '90+', (2024 - birth_year)::VARCHAR) AS age_group,
    gender, '***-**-****' AS ssn_redacted,
    if(email IS NULL, NULL, '[REDACTED]') AS email_redacted,
    if(phone IS NULL, NULL, '[REDACTED]') AS phone_redacted,
    '*** REDACTED ***' AS address_redacted, city, state, left(zip_code, 3) || '**' AS zip3,
    created_at::DATE - min(created_at::DATE) OVER () AS days_since_cohort_start,
    updated_at::DATE - min(updated_at::DATE) OVER () AS days_since_last_update
FROM current_patients WHERE deleted_at IS NULL
