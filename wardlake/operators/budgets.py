"""Report spend against monthly budgets and credit quotas, without enforcing either."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, to_date, when

from wardlake.functions import clock
from wardlake.functions.numbers import decimal_lit, first_match, percent
from wardlake.functions.pricing import CORE_WAREHOUSES, CREDIT_PRICE_USD, credits_to_usd
from wardlake.operators.periods import filter_since

DEFAULT_ALERT_PERCENT = 75
MONTHLY_QUOTA_CREDITS = 1000

# Threshold for each action, as a percentage of the quota.
QUOTA_ACTIONS = {"notify_at": 80, "suspend_at": 100, "suspend_immediate_at": 110}


def budget_utilization(
    metering: DataFrame,
    budgets: DataFrame,
    as_of: datetime,
    price: float = CREDIT_PRICE_USD,
) -> DataFrame:
    """Compare this month's budgets with month-to-date spend. A zero budget has a null status."""
    month_start = clock.timestamp_lit(clock.first_of_month(as_of))
    usage = (
        filter_since(metering, month_start)
        .groupBy("warehouse_name")
        .agg(F.sum("credits_used").alias("credits"))
    )
    budget = col("monthly_budget_usd")
    spend = credits_to_usd(coalesce("credits", lit(0)), price)
    threshold = coalesce("alert_threshold_pct", decimal_lit(DEFAULT_ALERT_PERCENT))
    status_rules = [
        (signum(spend * 100 - budget * pct) * signum(budget) >= 0, status)
        for pct, status in ((100, "BUDGET EXCEEDED"), (threshold, "APPROACHING LIMIT"))
    ]
    return (
        budgets.filter(col("budget_month") == to_date(month_start))
        .join(usage, "warehouse_name", "left")
        .select(
            "warehouse_name",
            budget,
            spend.alias("month_to_date_spend_usd"),
            (budget - spend).alias("remaining_budget_usd"),
            percent(spend, budget).alias("budget_utilization_pct"),
            threshold.alias("alert_threshold_pct"),
            when(budget != 0, first_match(status_rules, "WITHIN BUDGET")).alias(
                "budget_status"
            ),
        )
    )


def quota_crossings(
    metering: DataFrame,
    quota: float = MONTHLY_QUOTA_CREDITS,
    warehouses: Sequence[str] = CORE_WAREHOUSES,
) -> DataFrame:
    """Return the first hour per month that the warehouses' combined usage reached each threshold.

    The running total is computed over hourly aggregates, so a partition has at most 744 rows.
    """
    hour = col("hour")
    running_total = F.sum("credits").over(
        Window.partitionBy("quota_month").orderBy(hour)
    )
    return (
        metering.filter(col("warehouse_name").isin(*warehouses))
        .groupBy(clock.hour_start("start_time").alias("hour"))
        .agg(F.sum("credits_used").alias("credits"))
        .withColumn("quota_month", clock.month_start(hour))
        .withColumn("running", running_total)
        .groupBy("quota_month")
        .agg(
            F.sum("credits").alias("total_credits"),
            *(
                F.min(
                    when(col("running") * 100 >= decimal_lit(quota) * pct, hour)
                ).alias(action)
                for action, pct in QUOTA_ACTIONS.items()
            ),
        )
    )
