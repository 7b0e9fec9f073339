WITH pooled AS (
    SELECT credits_used, date_trunc('month', start_time)::DATE AS quota_month,
        date_trunc('hour', start_time) AS clock_hour,
        sum(credits_used) OVER (PARTITION BY quota_month ORDER BY clock_hour) AS running
    FROM warehouse_metering
    WHERE warehouse_name IN ('CLINICAL_INIT_WH', 'CLINICAL_CDC_WH', 'CLINICAL_INTERACTIVE_WH')
)
SELECT quota_month, sum(credits_used) AS total_credits,
    min(clock_hour) FILTER (running >= 800) AS notify_at,
    min(clock_hour) FILTER (running >= 1000) AS suspend_at,
    min(clock_hour) FILTER (running >= 1100) AS suspend_immediate_at
FROM pooled GROUP BY ALL
