SELECT *,
    CASE WHEN regexp_full_match(target_lag, '(?i)\d{1,6} (minute|hour)s?')
        THEN last_refresh_time + try_cast(target_lag AS INTERVAL) END AS next_refresh_time,
    date_diff('minute', last_refresh_time, TIMESTAMP '2024-01-30 23:59:00')
        AS minutes_since_refresh,
    if(minutes_since_refresh > 30, 'STALE', 'FRESH') AS freshness
FROM refresh_log
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_schema, table_name ORDER BY last_refresh_time DESC)
