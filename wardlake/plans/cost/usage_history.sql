WITH billed AS (
    SELECT warehouse_name, start_time::DATE AS usage_date, sum(credits_used) AS credits,
        sum(credits_used_compute) AS compute, sum(credits_used_cloud_services) AS services
    FROM warehouse_metering GROUP BY 1, 2
), executed AS (
    SELECT warehouse_name, start_time::DATE AS usage_date, count(*) AS statements,
        sum(bytes_scanned) AS scanned, sum(rows_produced) AS produced, sum(total_elapsed_time) AS ms
    FROM query_history WHERE warehouse_name IS NOT NULL GROUP BY 1, 2
)
SELECT warehouse_name, usage_date, coalesce(credits, 0) AS credits_used,
    coalesce(compute, 0) AS credits_used_compute,
    coalesce(services, 0) AS credits_used_cloud_services,
    coalesce(statements, 0) AS queries_executed, coalesce(scanned, 0)::BIGINT AS bytes_scanned,
    coalesce(produced, 0)::BIGINT AS rows_produced, coalesce(ms, 0)::BIGINT AS execution_time_ms,
    round(credits_used * 2, 2)::DECIMAL(18, 2) AS cost_usd, 100::DECIMAL(18, 2) AS daily_budget_usd,
    cost_usd AS budget_utilization_pct
FROM billed FULL JOIN executed USING (warehouse_name, usage_date)
