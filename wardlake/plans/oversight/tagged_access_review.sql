SELECT database_name, schema_name, user_name, role_name,
    CASE WHEN database_name = 'CLINICAL_DB'
        THEN if(schema_name = 'ANALYTICS', 'CONFIDENTIAL', 'PHI') END AS classification,
    CASE WHEN database_name = 'CLINICAL_DB' THEN 'HIPAA' END AS compliance_category,
    CASE WHEN database_name = 'CLINICAL_DB'
        THEN if(schema_name IN ('RAW_DATA', 'STAGING', 'ANALYTICS'), 'SCHEMA', 'DATABASE')
    END AS category_level,
    count(*) AS query_count, count(*) FILTER (execution_status = 'SUCCESS') AS successful_count,
    coalesce(sum(rows_produced), 0)::BIGINT AS rows_produced, max(start_time) AS last_access,
    coalesce(role_name = 'CLINICAL_DATA_SCIENTIST' AND database_name = 'CLINICAL_DB'
        AND schema_name IN ('RAW_DATA', 'STAGING'), false) AS barred
FROM query_history
WHERE start_time >= TIMESTAMP '2023-11-01 23:59'
GROUP BY 1, 2, 3, 4
