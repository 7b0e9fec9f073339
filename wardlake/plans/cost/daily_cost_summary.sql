SELECT start_time::DATE AS usage_date, warehouse_name, warehouse_size,
    sum(credits_used) AS total_credits_used, sum(credits_used_compute) AS compute_credits,
    sum(credits_used_cloud_services) AS cloud_service_credits, count(*) AS query_count,
    sum(bytes_scanned) / 1024 ** 3 AS gb_scanned, total_credits_used * 2 AS cost_usd,
    100::DECIMAL(18, 2) AS daily_budget_usd, cost_usd::DOUBLE AS budget_utilization_pct
FROM warehouse_metering WHERE start_time >= TIMESTAMP '2023-12-31' GROUP BY 1, 2, 3
