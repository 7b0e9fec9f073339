SELECT user_name, role_name, object_name, count(*) AS query_count,
    count(*) FILTER (execution_status IS DISTINCT FROM 'SUCCESS') AS unsuccessful_count,
    coalesce(sum(rows_produced), 0)::BIGINT AS rows_produced,
    min(start_time) AS first_access, max(start_time) AS last_access
FROM query_history
JOIN (SELECT DISTINCT query_id, object_name FROM (${policy_events})) USING (query_id)
GROUP BY 1, 2, 3
