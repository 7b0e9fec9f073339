"""Commands for monitoring platform costs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli.options import write_or_return
from wardlake.jobs import cost
from wardlake.plans.layers import Layers
from wardlake.sources.schemas import METERING, QUERY_HISTORY


def cost_baseline(
    spark: SparkSession, data: str, baseline: str, as_of: datetime
) -> DataFrame:
    """Recompute each warehouse's cost baseline. Run weekly."""
    return cost.refresh_baseline(Layers(spark, data).raw(METERING), baseline, as_of)


def cost_check(
    spark: SparkSession, data: str, baseline: str, alerts: str, as_of: datetime
) -> DataFrame:
    """Log an alert if today's spend is far above the stored baseline. Run hourly."""
    return cost.check_costs(Layers(spark, data).raw(METERING), baseline, alerts, as_of)


def cost_report(
    spark: SparkSession,
    data: str,
    as_of: datetime,
    days: int = 7,
    price: float = cost.REPORT_PRICE_USD,
    multiplier: float = 2,
    out: str | None = None,
) -> DataFrame | None:
    """Report today's total cost, recent core warehouse usage and the month's cost spikes."""
    report = cost.cost_report(
        Layers(spark, data).raw(METERING), as_of, days, price, multiplier
    )
    return write_or_return(
        report.orderBy("section", "usage_date", "credits", ascending=False), out
    )


def usage_history(spark: SparkSession, data: str, out: str) -> None:
    """Update the daily usage table for the dates covered by the metering and query logs."""
    layers = Layers(spark, data)
    cost.update_usage_history(layers.raw(METERING), layers.raw(QUERY_HISTORY), out)


COMMANDS = (cost_baseline, cost_check, cost_report, usage_history)
