SELECT warehouse_name, credits_today, avg_daily_credits AS baseline_avg,
    stddev_daily_credits AS baseline_stddev,
    (credits_today - baseline_avg) / nullif(baseline_stddev, 0) AS z_score,
    CASE WHEN z_score > 3 THEN 'CRITICAL ANOMALY (3σ+)' WHEN z_score > 2 THEN 'HIGH ANOMALY (2σ+)'
        ELSE 'MODERATE ANOMALY (1.5σ+)' END AS anomaly_severity,
    credits_today * 2 AS cost_today_usd, avg_daily_cost_usd AS baseline_cost_usd,
    cost_today_usd - baseline_cost_usd AS cost_variance_usd
FROM (${cost_baseline}) JOIN (
    SELECT warehouse_name, sum(credits_used) AS credits_today
    FROM warehouse_metering WHERE start_time >= TIMESTAMP '2024-01-30' GROUP BY ALL
) USING (warehouse_name)
WHERE z_score > 1.5
