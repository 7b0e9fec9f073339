WITH scanned AS (
    SELECT CASE table_name WHEN 'query_history' THEN 'AUDIT' ELSE 'RAW_DATA' END AS schema_name,
        table_name, column_name, kinds
    FROM (${text_values})
    WHERE table_name IN ('patient_changes', 'encounter_changes', 'query_history')
    UNION ALL
    SELECT DISTINCT ON (_cdc_seq, column_name) 'ANALYTICS', 'patients_fact', column_name, kinds
    FROM (${text_values}) SEMI JOIN current_patients USING (_cdc_seq)
    WHERE table_name = 'patient_changes' AND column_name IN (
        'patient_id', 'first_name', 'last_name', 'gender', 'state', 'email', 'phone')
)
SELECT schema_name, table_name, column_name,
    if(schema_name = 'ANALYTICS', 'CONFIDENTIAL', 'PHI') AS classification,
    CASE WHEN table_name = 'patient_changes' AND column_name IN ('ssn', 'email') THEN 'COLUMN'
        WHEN schema_name = 'AUDIT' THEN 'DATABASE' ELSE 'SCHEMA' END AS tag_level,
    count(*) FILTER (len(kinds) > 0) AS phi_rows,
    phi_rows > 0 AND schema_name = 'ANALYTICS' AS exposed
FROM scanned GROUP BY 1, 2, 3
