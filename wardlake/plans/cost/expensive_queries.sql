SELECT query_id, user_name, role_name, warehouse_name, query_type, start_time, execution_seconds,
    gb_scanned, credits_used_cloud_services, estimated_cost_usd, query_preview
FROM (${priced_statements})
WHERE start_time >= TIMESTAMP '2024-01-23' AND total_elapsed_time > 60000
    AND warehouse_name IS NOT NULL
ORDER BY estimated_cost_usd DESC, query_id LIMIT 100
