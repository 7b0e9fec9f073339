SELECT patient_id, upper(trim(first_name, ' ')) AS first_name,
    upper(trim(last_name, ' ')) AS last_name, date_of_birth, upper(gender) AS gender,
    '***-**-' || right(ssn, 4) AS ssn_masked, phone, lower(trim(email, ' ')) AS email, address,
    city, upper(state) AS state, zip_code, insurance_id,
    TIMESTAMP '2024-01-30 23:59:00' AS processed_timestamp, _cdc_timestamp, _cdc_operation, _cdc_seq
FROM patient_changes WHERE _cdc_operation IN ('INSERT', 'UPDATE')
