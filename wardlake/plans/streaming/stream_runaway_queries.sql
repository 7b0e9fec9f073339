SELECT query_id, user_name, warehouse_name, warehouse_size, start_time, execution_seconds,
    estimated_cost_usd, query_preview
FROM (${priced_statements}) WHERE warehouse_name IS NOT NULL AND estimated_cost_usd > 100
