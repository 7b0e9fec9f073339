WITH spent AS (
    SELECT warehouse_name, sum(credits_used) * 2 AS dollars
    FROM warehouse_metering WHERE start_time >= TIMESTAMP '2024-01-01' GROUP BY ALL
)
SELECT warehouse_name, monthly_budget_usd, coalesce(dollars, 0) AS month_to_date_spend_usd,
    monthly_budget_usd - month_to_date_spend_usd AS remaining_budget_usd,
    100 * month_to_date_spend_usd / nullif(monthly_budget_usd, 0) AS budget_utilization_pct,
    coalesce(b.alert_threshold_pct, 75)::DECIMAL(5, 2) AS alert_threshold_pct,
    CASE WHEN budget_utilization_pct >= 100 THEN 'BUDGET EXCEEDED'
        WHEN budget_utilization_pct >= coalesce(b.alert_threshold_pct, 75) THEN 'APPROACHING LIMIT'
        WHEN budget_utilization_pct IS NOT NULL THEN 'WITHIN BUDGET' END AS budget_status
FROM monthly_budgets b LEFT JOIN spent USING (warehouse_name)
WHERE budget_month = DATE '2024-01-01'
