"""Queries for platform cost reporting, anomaly detection and budget tracking."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs import cost
from wardlake.jobs.cost import REPORT_PRICE_USD
from wardlake.operators import budgets, spend, spend_anomalies
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources.schemas import METERING, MONTHLY_BUDGETS, QUERY_HISTORY


def daily_cost_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise daily credits, data scanned, cost and budget usage per warehouse over 30 days."""
    return spend.daily_cost_summary(Layers(spark, data_dir).raw(METERING), as_of)


def cost_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each warehouse's spend since midnight with the daily budget."""
    return spend.cost_today(Layers(spark, data_dir).raw(METERING), as_of)


def warehouse_credits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return credit usage per core warehouse over the last seven days."""
    return spend.warehouse_credits(Layers(spark, data_dir).raw(METERING), as_of)


def warehouse_daily_costs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily cost per core warehouse for the last seven days."""
    metering = Layers(spark, data_dir).raw(METERING)
    return spend.warehouse_daily_costs(metering, as_of, REPORT_PRICE_USD)


def daily_cost_total(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's total cost across all clinical warehouses."""
    return spend.daily_cost_total(
        Layers(spark, data_dir).raw(METERING), as_of, REPORT_PRICE_USD
    )


def cost_spikes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return days in the last 30 when a warehouse used more than twice its mean daily credits."""
    metering = Layers(spark, data_dir).raw(METERING)
    return spend_anomalies.cost_spikes(metering, as_of, REPORT_PRICE_USD)


def cost_monitor_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the cost report: today's total, seven-day core warehouse costs and 30-day spikes."""
    return cost.cost_report(Layers(spark, data_dir).raw(METERING), as_of)


def query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each query in the query history."""
    return spend.query_cost(Layers(spark, data_dir).raw(QUERY_HISTORY))


def expensive_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 100 most expensive queries of the last week that ran for over a minute."""
    return spend.expensive_queries(Layers(spark, data_dir).raw(QUERY_HISTORY), as_of)


def cost_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute and store the mean and standard deviation of daily credits per warehouse."""
    metering = Layers(spark, data_dir).raw(METERING)
    return cost.refresh_baseline(metering, new_work_dir(spark, "baseline"), as_of)


def cost_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return warehouses whose usage today is more than 1.5 standard deviations above baseline."""
    metering = Layers(spark, data_dir).raw(METERING)
    baseline = spend_anomalies.cost_baseline(metering, as_of)
    return spend_anomalies.cost_anomalies(metering, baseline, as_of)


def cost_alert_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the baseline, check today's usage against it and return the alert log."""
    metering = Layers(spark, data_dir).raw(METERING)
    output_dir = new_work_dir(spark, "cost")
    cost.refresh_baseline(metering, f"{output_dir}/baseline", as_of)
    return cost.check_costs(
        metering, f"{output_dir}/baseline", f"{output_dir}/alerts", as_of
    )


def budget_utilization(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each warehouse's current monthly budget with its month-to-date spend."""
    layers = Layers(spark, data_dir)
    return budgets.budget_utilization(
        layers.raw(METERING), layers.raw(MONTHLY_BUDGETS), as_of
    )


def quota_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the core warehouses reached 80%, 100% and 110% of their quota in each month."""
    return budgets.quota_crossings(Layers(spark, data_dir).raw(METERING))


def usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the daily warehouse usage table from the metering and query logs."""
    layers = Layers(spark, data_dir)
    output_dir = new_work_dir(spark, "usage")
    return cost.update_usage_history(
        layers.raw(METERING), layers.raw(QUERY_HISTORY), output_dir
    )
