"""Scheduled cost jobs: weekly baseline, hourly anomaly check, daily usage history and report."""

from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.operators import spend, spend_anomalies
from wardlake.operators.combine import union_with_label
from wardlake.sources.tables import Table

# The cost report budgets at a higher price per credit than the monitoring tables.
REPORT_PRICE_USD = 3


def refresh_baseline(metering: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Recompute and overwrite the cost baseline, and return it."""
    baseline = spend_anomalies.cost_baseline(metering, as_of)
    return Table(metering.sparkSession, path).replace(baseline)


def check_costs(
    metering: DataFrame, baseline_path: str, alert_path: str, as_of: datetime
) -> DataFrame:
    """Score today's spend against the baseline, log at most one alert, and return the alert log."""
    spark = metering.sparkSession
    anomalies = spend_anomalies.cost_anomalies(
        metering, Table(spark, baseline_path).read(), as_of
    )
    alert_log = Table(spark, alert_path)
    alert_log.append_new(spend_anomalies.cost_alerts(anomalies, as_of), ["alert_id"])
    return alert_log.read()


def update_usage_history(
    metering: DataFrame, query_history: DataFrame, path: str
) -> DataFrame:
    """Overwrite the usage history for dates covered by the inputs, preserving all other dates."""
    table = Table(metering.sparkSession, path)
    usage = spend.usage_history(metering, query_history)
    if table.exists():
        updated_dates = usage.select("usage_date").distinct()
        usage = usage.unionByName(
            table.read().join(updated_dates, "usage_date", "left_anti")
        )
    return table.replace(usage)


def cost_report(
    metering: DataFrame,
    as_of: datetime,
    days: int = 7,
    credit_price: float = REPORT_PRICE_USD,
    spike_multiplier: float = 2,
) -> DataFrame:
    """Build the cost report, with rows labelled by ``section``.

    The sections are today's total, core warehouse costs over the last ``days`` days, and cost
    spikes over the past month.
    """
    sections = {
        "today": spend.daily_cost_total(metering, as_of, credit_price),
        "week": spend.warehouse_daily_costs(metering, as_of, credit_price, days=days),
        "spike": spend_anomalies.cost_spikes(
            metering, as_of, credit_price, spike_multiplier
        ),
    }
    return union_with_label(sections, "section").select(
        "section",
        "warehouse_name",
        "usage_date",
        "credits",
        "cost_usd",
        "query_count",
        "warehouses_used",
        "avg_credits",
        "z_score",
    )
