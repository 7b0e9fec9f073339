WITH declared(table_name, primary_key, required, limits) AS (VALUES
    ('patient_changes', 'patient_id', ['first_name', 'last_name', 'date_of_birth'],
        MAP {'patient_id': 50, 'first_name': 100, 'last_name': 100, 'gender': 20, 'ssn': 11,
            'address': 200, 'city': 100, 'state': 2, 'zip_code': 10, 'phone': 20, 'email': 100}),
    ('encounter_changes', 'encounter_id', ['patient_id', 'encounter_date'],
        MAP {'encounter_id': 50, 'patient_id': 50, 'encounter_type': 50, 'chief_complaint': 500,
            'primary_diagnosis_code': 20, 'diagnosis_description': 500, 'encounter_status': 20}),
    ('lab_result_changes', 'lab_result_id', ['patient_id', 'test_name', 'result_date'],
        MAP {'lab_result_id': 50, 'encounter_id': 50, 'patient_id': 50, 'test_name': 200,
            'test_code': 20, 'result_value': 100, 'result_unit': 50, 'reference_range': 100,
            'abnormal_flag': 10})
), cells(table_name, column_name, cell) AS (
    SELECT 'patient_changes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_changes WHERE _cdc_operation = 'INSERT')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'encounter_changes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM encounter_changes WHERE _cdc_operation = 'INSERT')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'lab_result_changes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lab_result_changes WHERE _cdc_operation = 'INSERT')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), checked AS (
    FROM cells JOIN declared USING (table_name)
)
SELECT table_name, column_name, 'primary_key' AS rule, count(*) AS rows_checked,
    count(*) - count(DISTINCT cell) AS violations
FROM checked WHERE column_name = primary_key GROUP BY 1, 2
UNION ALL SELECT table_name, column_name, 'not_null', count(*), count(*) FILTER (cell IS NULL)
FROM checked WHERE list_contains(required, column_name) GROUP BY 1, 2
UNION ALL SELECT table_name, column_name, 'max_length', count(*),
    count(*) FILTER (length(cell) > limits[column_name])
FROM checked WHERE map_contains(limits, column_name) GROUP BY 1, 2
