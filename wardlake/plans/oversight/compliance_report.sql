WITH leaks AS (
    FROM (${text_values}) WHERE len(kinds) > 0
), checks(category, check_item, passed) AS (
    SELECT 'Data Masking', 'PHI/PII Masking Policies Applied', count(DISTINCT policy_name) >= 4
    FROM policy_log WHERE policy_kind = 'MASKING_POLICY'
    UNION ALL SELECT 'Access Control', 'Row Access Policies Configured',
        EXISTS (FROM policy_log WHERE policy_kind = 'ROW_ACCESS_POLICY')
    UNION ALL SELECT 'Audit Logging', 'Query History Monitoring Active',
        EXISTS (${data_access_audit})
    UNION ALL SELECT 'Database Security', 'Trust Center Enabled',
        NOT EXISTS (FROM leaks WHERE column_name = 'query_text')
    UNION ALL SELECT 'Data Classification', 'Tags Applied to Sensitive Data', NOT EXISTS (
        FROM leaks JOIN current_patients USING (_cdc_seq)
        WHERE table_name = 'patient_changes' AND column_name IN ('email', 'phone'))
)
SELECT category, check_item, if(passed, 'COMPLIANT', 'NON-COMPLIANT') AS status,
    TIMESTAMP '2024-01-30 23:59:00' AS check_date
FROM checks
