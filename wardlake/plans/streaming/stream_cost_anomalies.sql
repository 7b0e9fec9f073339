SELECT warehouse_name, usage_date, credits, avg_daily_credits AS baseline_avg,
    stddev_daily_credits AS baseline_stddev,
    (credits - baseline_avg) / nullif(baseline_stddev, 0) AS z_score,
    CASE WHEN z_score > 3 THEN 'CRITICAL' WHEN z_score > 2 THEN 'HIGH'
        WHEN z_score > 1.5 THEN 'MODERATE' ELSE 'NORMAL' END AS severity
FROM (
    SELECT warehouse_name, start_time::DATE AS usage_date, sum(credits_used) AS credits
    FROM warehouse_metering GROUP BY ALL
) LEFT JOIN (${cost_baseline}) USING (warehouse_name)
