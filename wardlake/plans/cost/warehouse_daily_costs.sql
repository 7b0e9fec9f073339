SELECT warehouse_name, start_time::DATE AS usage_date, sum(credits_used) AS credits,
    count(*) AS query_count, credits * 3 AS cost_usd
FROM warehouse_metering
WHERE start_time >= TIMESTAMP '2024-01-23 23:59:00'
    AND warehouse_name IN ('CLINICAL_INIT_WH', 'CLINICAL_CDC_WH', 'CLINICAL_INTERACTIVE_WH')
GROUP BY 1, 2
