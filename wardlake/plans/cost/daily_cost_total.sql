SELECT DATE '2024-01-30' AS usage_date, coalesce(sum(credits_used), 0) AS credits,
    credits * 3 AS cost_usd, count(*) AS query_count,
    count(DISTINCT warehouse_name) AS warehouses_used
FROM warehouse_metering
WHERE start_time::DATE = DATE '2024-01-30' AND starts_with(warehouse_name, 'CLINICAL')
