"""Cost reports for the analytics platform, built from its metering and query logs.

``credit_price`` is in USD per credit. Lookback windows have no upper bound. Metering rows are not
deduplicated, because the log has no key to distinguish a duplicate from a separate charge.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    substring,
    to_date,
    try_divide,
)

from wardlake.functions import clock
from wardlake.functions.numbers import decimal_lit, first_match, percent, total
from wardlake.functions.pricing import (
    CORE_WAREHOUSES,
    CREDIT_PRICE_USD,
    DAILY_BUDGET_USD,
    credits_to_usd,
    bytes_to_gib,
    statement_cost,
)
from wardlake.operators.periods import filter_since

# Status labels, keyed by the percentage of the daily budget that spend must exceed.
BUDGET_STATUS = {100: "OVER BUDGET", 75: "WARNING: 75%+", 50: "NORMAL: 50-75%"}
LOW_SPEND_STATUS = "HEALTHY: <50%"

PREVIEW_LENGTH = 200


def usage_date() -> Column:
    """Return a log row's start date, to which all of its usage is billed."""
    return to_date("start_time").alias("usage_date")


def daily_credits(metering: DataFrame) -> DataFrame:
    """Sum credits and count metering rows per warehouse and date. Idle dates are omitted."""
    return metering.groupBy("warehouse_name", usage_date()).agg(
        F.sum("credits_used").alias("credits"), count("*").alias("query_count")
    )


def _budget_as_decimal(amount: float) -> Column:
    return decimal_lit(amount).cast("decimal(18,2)")


def daily_cost_summary(
    metering: DataFrame,
    as_of: datetime,
    credit_price: float = CREDIT_PRICE_USD,
    budget: float = DAILY_BUDGET_USD,
) -> DataFrame:
    """Summarize 30 days of usage, cost and budget utilization by date, warehouse and size."""
    cost = credits_to_usd(F.sum("credits_used"), credit_price)
    return (
        filter_since(metering, clock.midnight(as_of, days_back=30))
        .groupBy(usage_date(), "warehouse_name", "warehouse_size")
        .agg(
            F.sum("credits_used").alias("total_credits_used"),
            F.sum("credits_used_compute").alias("compute_credits"),
            F.sum("credits_used_cloud_services").alias("cloud_service_credits"),
            count("*").alias("query_count"),
            bytes_to_gib(F.sum("bytes_scanned")).alias("gb_scanned"),
            cost.alias("cost_usd"),
            _budget_as_decimal(budget).alias("daily_budget_usd"),
            percent(cost, _budget_as_decimal(budget)).alias("budget_utilization_pct"),
        )
    )


def cost_today(
    metering: DataFrame,
    as_of: datetime,
    credit_price: float = CREDIT_PRICE_USD,
    budget: float = DAILY_BUDGET_USD,
) -> DataFrame:
    """Compare spend since midnight with the daily budget, per warehouse, size and state."""
    cost = credits_to_usd(F.sum("credits_used"), credit_price)
    daily_budget = _budget_as_decimal(budget)
    status_rules = [
        (cost * 100 > daily_budget * threshold_pct, status)
        for threshold_pct, status in BUDGET_STATUS.items()
    ]
    return (
        filter_since(metering, clock.midnight(as_of))
        .groupBy("warehouse_name", "warehouse_size", "state")
        .agg(
            F.sum("credits_used").alias("credits_used_today"),
            cost.alias("cost_usd_today"),
            daily_budget.alias("daily_budget"),
            percent(cost, daily_budget).alias("budget_utilization_pct"),
            first_match(status_rules, LOW_SPEND_STATUS).alias("budget_status"),
        )
    )


def _filter_metering(
    metering: DataFrame, warehouses: Sequence[str], start: Column
) -> DataFrame:
    return filter_since(metering, start).filter(col("warehouse_name").isin(*warehouses))


def warehouse_credits(
    metering: DataFrame,
    as_of: datetime,
    warehouses: Sequence[str] = CORE_WAREHOUSES,
    days: int = 7,
) -> DataFrame:
    """Sum credits and count metering rows for ``warehouses`` over the last ``days`` * 24 hours."""
    return (
        _filter_metering(metering, warehouses, clock.days_ago(as_of, days))
        .groupBy("warehouse_name")
        .agg(F.sum("credits_used").alias("credits"), count("*").alias("metering_rows"))
    )


def warehouse_daily_costs(
    metering: DataFrame,
    as_of: datetime,
    credit_price: float,
    warehouses: Sequence[str] = CORE_WAREHOUSES,
    days: int = 7,
) -> DataFrame:
    """Return daily credits and cost for ``warehouses`` over the last ``days`` * 24 hours."""
    daily_df = daily_credits(
        _filter_metering(metering, warehouses, clock.days_ago(as_of, days))
    )
    return daily_df.withColumn("cost_usd", credits_to_usd(col("credits"), credit_price))


def daily_cost_total(
    metering: DataFrame, as_of: datetime, credit_price: float, prefix: str = "CLINICAL"
) -> DataFrame:
    """Return one row of totals for the ``as_of`` date across warehouses starting with ``prefix``."""
    return (
        filter_since(metering, clock.midnight(as_of))
        .filter(col("start_time") < clock.midnight(as_of, days_back=-1))
        .filter(col("warehouse_name").startswith(prefix))
        .agg(
            to_date(clock.timestamp_lit(as_of)).alias("usage_date"),
            total("credits_used").alias("credits"),
            credits_to_usd(total("credits_used"), credit_price).alias("cost_usd"),
            count("*").alias("query_count"),
            count_distinct("warehouse_name").alias("warehouses_used"),
        )
    )


def _add_query_costs(query_history: DataFrame, credit_price: float) -> DataFrame:
    return query_history.withColumns(
        {
            "execution_seconds": col("total_elapsed_time") / 1000,
            "gb_scanned": bytes_to_gib(col("bytes_scanned")),
            "estimated_cost_usd": statement_cost(credit_price),
            "query_preview": substring("query_text", 1, PREVIEW_LENGTH),
        }
    )


def query_cost(
    query_history: DataFrame,
    query_ids: Sequence[str] | None = None,
    credit_price: float = CREDIT_PRICE_USD,
) -> DataFrame:
    """Estimate the cost of the given queries (all by default) from run time and warehouse size."""
    if query_ids is not None:
        query_history = query_history.filter(col("query_id").isin(*query_ids))
    return _add_query_costs(query_history, credit_price).select(
        "query_id",
        "query_text",
        "warehouse_name",
        "execution_seconds",
        "gb_scanned",
        "rows_produced",
        "credits_used_cloud_services",
        "estimated_cost_usd",
    )


def expensive_queries(
    query_history: DataFrame,
    as_of: datetime,
    credit_price: float = CREDIT_PRICE_USD,
    limit: int = 100,
) -> DataFrame:
    """Return the past week's most expensive queries that ran on a warehouse for over a minute."""
    recent_queries = filter_since(query_history, clock.midnight(as_of, days_back=7))
    slow_queries = recent_queries.filter(
        isnotnull("warehouse_name") & (col("total_elapsed_time") > 60_000)
    )
    return (
        _add_query_costs(slow_queries, credit_price)
        .select(
            "query_id",
            "user_name",
            "role_name",
            "warehouse_name",
            "query_type",
            "start_time",
            "execution_seconds",
            "gb_scanned",
            "credits_used_cloud_services",
            "estimated_cost_usd",
            "query_preview",
        )
        .orderBy(desc("estimated_cost_usd"), "query_id")
        .limit(limit)
    )


def runaway_queries(
    query_history: DataFrame,
    credit_price: float = CREDIT_PRICE_USD,
    budget: float = DAILY_BUDGET_USD,
) -> DataFrame:
    """Return queries that individually cost more than the daily budget. Supports streaming."""
    return (
        _add_query_costs(query_history, credit_price)
        .filter(isnotnull("warehouse_name") & (col("estimated_cost_usd") > budget))
        .select(
            "query_id",
            "user_name",
            "warehouse_name",
            "warehouse_size",
            "start_time",
            "execution_seconds",
            "estimated_cost_usd",
            "query_preview",
        )
    )


def usage_history(
    metering: DataFrame,
    query_history: DataFrame,
    credit_price: float = CREDIT_PRICE_USD,
    budget: float = DAILY_BUDGET_USD,
) -> DataFrame:
    """Summarize credits and workload per warehouse and date from both logs in one aggregation."""
    credit_columns = [
        "credits_used",
        "credits_used_compute",
        "credits_used_cloud_services",
    ]
    credits_df = metering.select("warehouse_name", usage_date(), *credit_columns)
    workload_df = query_history.select(
        "warehouse_name",
        usage_date(),
        lit(1).alias("queries_executed"),
        "bytes_scanned",
        "rows_produced",
        col("total_elapsed_time").alias("execution_time_ms"),
    )
    usage_df = credits_df.unionByName(workload_df, allowMissingColumns=True)
    keys = usage_df.columns[:2]
    measures = usage_df.columns[2:]
    cost = credits_to_usd(total("credits_used"), credit_price).cast("decimal(18,2)")
    utilization_pct = try_divide(cost * 100, _budget_as_decimal(budget)).cast(
        "decimal(18,2)"
    )
    return (
        usage_df.filter(isnotnull("warehouse_name"))
        .groupBy(*keys)
        .agg(
            *(total(name).alias(name) for name in measures),
            cost.alias("cost_usd"),
            _budget_as_decimal(budget).alias("daily_budget_usd"),
            utilization_pct.alias("budget_utilization_pct"),
        )
    )
