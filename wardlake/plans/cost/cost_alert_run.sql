SELECT 'COST_ANOMALY@2024-01-30T23:59:00' AS alert_id,
    TIMESTAMP '2024-01-30 23:59:00' AS alert_timestamp, 'COST_ANOMALY' AS alert_type,
    'COST ANOMALY DETECTED: ' || count(*) || ' warehouse(s) over 2σ above baseline'
        AS alert_message,
    count(*) AS anomaly_count, false AS acknowledged, NULL::VARCHAR AS acknowledged_by,
    NULL::TIMESTAMP AS acknowledged_at
FROM (${cost_anomalies}) WHERE z_score > 2 HAVING count(*) > 0
