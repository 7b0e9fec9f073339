-- The means are rounded half up in whole ten-thousandths of a credit, to avoid binary error.
WITH daily AS (
    SELECT warehouse_name, start_time::DATE, sum(credits_used) AS credits
    FROM warehouse_metering WHERE start_time >= TIMESTAMP '2023-12-31' GROUP BY 1, 2
), totals AS (
    SELECT warehouse_name, (sum(credits) * 10000)::HUGEINT AS units, count(*) AS n,
        stddev_samp(credits) AS spread
    FROM daily GROUP BY ALL
)
SELECT warehouse_name,
    (sign(units) * ((2 * abs(units) + n) // (2 * n)) / 10000)::DECIMAL(18, 4) AS avg_daily_credits,
    spread::DECIMAL(18, 4) AS stddev_daily_credits,
    (sign(units) * ((abs(units) + 25 * n) // (50 * n)) / 100)::DECIMAL(18, 2) AS avg_daily_cost_usd,
    TIMESTAMP '2024-01-30 23:59:00' AS baseline_calculated_at
FROM totals
