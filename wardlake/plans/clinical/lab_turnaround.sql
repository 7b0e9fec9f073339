SELECT test_name, count(*) AS test_count, avg(waited) AS avg_turnaround_hours,
    quantile_cont(waited, 0.5) AS median_turnaround_hours,
    quantile_cont(waited, 0.95) AS p95_turnaround_hours,
    count(*) FILTER (waited > 24) AS delayed_count, 100 * delayed_count / test_count AS delayed_pct
FROM (SELECT *, date_diff('hour', test_date, result_date) AS waited FROM current_labs)
WHERE test_date >= TIMESTAMP '2023-10-30' AND result_date IS NOT NULL
GROUP BY test_name HAVING test_count >= 100
ORDER BY avg_turnaround_hours DESC, test_name NULLS LAST LIMIT 20
