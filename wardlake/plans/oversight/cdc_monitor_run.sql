SELECT m.table_name, consumed_at, count(_cdc_seq) AS pending_changes,
    pending_changes > 0 AS has_data, min(_cdc_timestamp) AS oldest_pending,
    consumed_at + INTERVAL 14 DAY AS stale_after,
    TIMESTAMP '2024-01-30 23:59:00' > stale_after AS is_stale
FROM (VALUES
    ('patient_changes', TIMESTAMP '2024-01-10 00:00:00'),
    ('encounter_changes', TIMESTAMP '2024-01-30 12:00:00'),
    ('prescription_changes', TIMESTAMP '2024-01-16 23:59:00'),
    ('lab_result_changes', TIMESTAMP '2024-01-30 00:00:00'),
    ('vital_sign_changes', TIMESTAMP '2024-01-30 23:59:00')
) m(table_name, consumed_at)
LEFT JOIN (${captured_changes}) c ON c.table_name = m.table_name AND _cdc_timestamp > consumed_at
GROUP BY 1, 2
