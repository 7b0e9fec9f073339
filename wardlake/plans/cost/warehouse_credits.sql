SELECT warehouse_name, sum(credits) AS credits, sum(query_count)::BIGINT AS metering_rows
FROM (${warehouse_daily_costs}) GROUP BY ALL
