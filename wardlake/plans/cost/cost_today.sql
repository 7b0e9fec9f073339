SELECT warehouse_name, warehouse_size, state, sum(credits_used) AS credits_used_today,
    credits_used_today * 2 AS cost_usd_today, 100::DECIMAL(18, 2) AS daily_budget,
    cost_usd_today::DOUBLE AS budget_utilization_pct,
    CASE WHEN cost_usd_today > 100 THEN 'OVER BUDGET' WHEN cost_usd_today > 75 THEN 'WARNING: 75%+'
        WHEN cost_usd_today > 50 THEN 'NORMAL: 50-75%' ELSE 'HEALTHY: <50%' END AS budget_status
FROM warehouse_metering WHERE start_time >= TIMESTAMP '2024-01-30' GROUP BY 1, 2, 3
