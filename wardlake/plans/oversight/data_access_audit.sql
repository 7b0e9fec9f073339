SELECT query_id, query_text, user_name, role_name, database_name, schema_name, start_time, end_time,
    total_elapsed_time, rows_produced, execution_status
FROM query_history
WHERE database_name = 'CLINICAL_DB' AND start_time >= TIMESTAMP '2023-11-01 23:59:00'
