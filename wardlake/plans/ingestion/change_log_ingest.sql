SELECT table_name, _cdc_operation AS operation, verdict, count(*) AS row_count,
    count(DISTINCT record_id) AS record_count,
    min(_cdc_timestamp) AS first_change, max(_cdc_timestamp) AS last_change
FROM (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY table_name, _cdc_seq) > 1 THEN 'repeat'
        WHEN _cdc_operation = 'DELETE' THEN 'accepted'
        WHEN _cdc_operation IN ('INSERT', 'UPDATE') AND patient_id IS NOT NULL THEN 'accepted'
        ELSE 'rejected' END AS verdict
    FROM (${captured_changes})
)
GROUP BY ALL
