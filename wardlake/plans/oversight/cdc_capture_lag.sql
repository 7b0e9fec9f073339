SELECT table_name, date_trunc('month', _cdc_timestamp)::DATE AS capture_month,
    count(*) AS change_count, avg(waited) AS avg_lag_seconds, max(waited) AS max_lag_seconds,
    count(*) FILTER (waited >= 300) AS missed_count,
    100 * (change_count - missed_count) / change_count AS on_time_pct
FROM (
    SELECT DISTINCT ON (table_name, _cdc_seq) table_name, _cdc_timestamp,
        (epoch_us(_cdc_timestamp) - epoch_us(updated_at)) / 1e6 AS waited
    FROM (${captured_changes}) WHERE updated_at IS NOT NULL
)
GROUP BY 1, 2
