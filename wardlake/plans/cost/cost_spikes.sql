WITH daily AS (
    SELECT warehouse_name, start_time::DATE AS usage_date, sum(credits_used) AS credits,
        count(*) AS query_count, credits * 3 AS cost_usd
    FROM warehouse_metering WHERE start_time >= TIMESTAMP '2023-12-31 23:59:00' GROUP BY 1, 2
), usual AS (
    SELECT warehouse_name, avg(credits) AS avg_credits, stddev_samp(credits) AS spread
    FROM daily GROUP BY ALL
)
SELECT daily.*, avg_credits, coalesce((credits - avg_credits) / nullif(spread, 0), 0) AS z_score
FROM daily JOIN usual USING (warehouse_name) WHERE credits > 2 * avg_credits
