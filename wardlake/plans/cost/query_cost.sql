SELECT query_id, query_text, warehouse_name, execution_seconds, gb_scanned, rows_produced,
    credits_used_cloud_services, estimated_cost_usd
FROM (${priced_statements})
