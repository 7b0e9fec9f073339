WITH backlog AS (
    SELECT table_name, count(*) FILTER (_cdc_timestamp >= TIMESTAMP '2024-01-29') AS pending
    FROM unnest(['patient_changes', 'encounter_changes', 'prescription_changes',
        'lab_result_changes', 'vital_sign_changes']) logs(table_name)
    LEFT JOIN (${captured_changes}) USING (table_name) GROUP BY ALL
)
SELECT 'pending_changes' AS metric, table_name AS subject, pending::DECIMAL(38, 4) AS value
FROM backlog
UNION ALL SELECT 'fact_rows', * FROM (${table_row_counts})
WHERE EXISTS (FROM backlog WHERE pending > 0)
UNION ALL SELECT 'credits', warehouse_name, credits FROM (${warehouse_credits})
UNION ALL SELECT 'metering_rows', warehouse_name, metering_rows FROM (${warehouse_credits})
