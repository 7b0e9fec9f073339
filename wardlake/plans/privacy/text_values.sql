-- Every text value of the scanned tables, with the kinds of identifier that it holds.
WITH cells(table_name, rows_scanned, _cdc_seq, event_date, column_name, cell) AS (
    SELECT 'patient_changes', n, _cdc_seq, _cdc_timestamp::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM patient_changes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (patient_id, first_name, last_name, gender, ssn, phone,
        email, address, city, state, zip_code, insurance_id, _cdc_operation))
    UNION ALL SELECT 'encounter_changes', n, _cdc_seq, _cdc_timestamp::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM encounter_changes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (encounter_id, patient_id, encounter_type, facility_id,
        provider_id, primary_diagnosis_code, encounter_status, chief_complaint,
        diagnosis_description, _cdc_operation))
    UNION ALL SELECT 'prescription_changes', n, _cdc_seq, _cdc_timestamp::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM prescription_changes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (prescription_id, patient_id, encounter_id,
        medication_name, medication_code, dosage, frequency, prescribing_provider_id, pharmacy_id,
        status, _cdc_operation))
    UNION ALL SELECT 'lab_result_changes', n, _cdc_seq, _cdc_timestamp::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM lab_result_changes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (lab_result_id, patient_id, encounter_id, test_name,
        test_code, result_value, result_unit, reference_range, abnormal_flag, ordering_provider_id,
        lab_facility_id, _cdc_operation))
    UNION ALL SELECT 'vital_sign_changes', n, _cdc_seq, _cdc_timestamp::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM vital_sign_changes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (vital_sign_id, patient_id, encounter_id,
        _cdc_operation))
    UNION ALL SELECT 'clinical_notes', n, NULL, note_date::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM clinical_notes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (patient_id, encounter_id, note_type, note_text))
    UNION ALL SELECT 'query_history', n, NULL, start_time::DATE, name, cell
    FROM (SELECT *, count(*) OVER () AS n FROM query_history)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (query_id, query_text, query_type, query_name,
        user_name, role_name, database_name, schema_name, warehouse_name, warehouse_size,
        execution_status))
)
SELECT * EXCLUDE (cell), list_distinct([
    if(regexp_matches(cell, '(^|\D)\d{3}-\d{2}-\d{4}(\D|$)'), 'SSN', NULL),
    if(regexp_matches(cell, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), 'EMAIL', NULL),
    if(regexp_matches(cell, '(\(\d{3}\)[\s\v]?|(^|\D)\d{3}[-.])\d{3}[-.]\d{4}(\D|$)'),
        'PHONE', NULL)
]) AS kinds
FROM cells
