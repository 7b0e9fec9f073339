WITH panels AS (
    SELECT query_name, count(*) AS total_queries, count(ms) AS n,
        list(ms ORDER BY ms) FILTER (ms IS NOT NULL) AS times, count(*) FILTER (ms < 100) AS fast
    FROM query_history, (SELECT if(execution_status = 'SUCCESS', total_elapsed_time, NULL) AS ms)
    WHERE query_name IS NOT NULL GROUP BY ROLLUP (query_name)
)
SELECT query_name, total_queries, n AS successful_queries, total_queries - n AS failed_queries,
    list_avg(times) AS mean_ms, list_median(times) AS median_ms, times[1] AS min_ms,
    times[n] AS max_ms, times[n * 95 // 100 + 1] AS p95_ms, times[n * 99 // 100 + 1] AS p99_ms,
    100 * fast / nullif(n, 0) AS pct_under_100ms, pct_under_100ms >= 95 AS target_met
FROM panels
