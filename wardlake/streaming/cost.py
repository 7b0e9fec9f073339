"""Streaming cost alerts based on the metering and query logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.pricing import DAILY_BUDGET_USD
from wardlake.operators.spend import daily_credits, runaway_queries
from wardlake.operators.spend_anomalies import classify_daily_spend
from wardlake.streaming.sinks import (
    ALERT_LAG,
    Lag,
    StreamTable,
    UpsertTable,
    bind_inputs,
)


def score_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the anomaly score table, with one row per warehouse and date."""
    return UpsertTable(spark, path, ["warehouse_name", "usage_date"])


def stream_cost_anomalies(
    metering: DataFrame, baseline: DataFrame, table: UpsertTable, lag: Lag = ALERT_LAG
) -> StreamingQuery:
    """Aggregate daily credits per warehouse and reclassify a day whenever it receives new rows.

    The state holds one sum per warehouse and date. It never expires, as billing rows arrive late.
    """
    bind_inputs(table.path, metering)
    return table.follow(
        daily_credits(metering),
        lag,
        lambda daily_df: classify_daily_spend(daily_df, baseline),
    )


def stream_runaway_queries(
    query_history: DataFrame,
    table: StreamTable,
    lag: Lag = ALERT_LAG,
    budget: float = DAILY_BUDGET_USD,
) -> StreamingQuery:
    """Append an alert for each query whose cost alone exceeds the daily ``budget``."""
    bind_inputs(table.path, query_history)
    return table.follow(runaway_queries(query_history, budget=budget), lag)
