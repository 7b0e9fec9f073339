WITH changes AS (
    SELECT *, lead(_cdc_timestamp) OVER (
        PARTITION BY patient_id ORDER BY _cdc_timestamp, _cdc_seq) AS valid_to
    FROM (SELECT DISTINCT * FROM patient_changes)
)
SELECT patient_id, first_name, last_name, date_of_birth, gender, ssn, phone, email, address, city,
    state, zip_code, insurance_id, deleted_at,
    row_number() OVER (PARTITION BY patient_id ORDER BY _cdc_timestamp, _cdc_seq) AS version,
    _cdc_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM changes WHERE _cdc_operation IN ('INSERT', 'UPDATE')
