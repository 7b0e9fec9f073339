"""Platform monitoring: CDC backlog, capture lag, table freshness and query latency."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    regexp_extract,
    timestamp_add,
    when,
)

from wardlake.functions import clock
from wardlake.functions.numbers import mean, percent, ratio, total
from wardlake.operators.combine import union_with_label
from wardlake.operators.skew import first_per_group
from wardlake.session import create_literal_df

STREAM_RETENTION = timedelta(days=14)
CAPTURE_TARGET_SECONDS = 300
STALE_AFTER_MINUTES = 30

_TARGET_LAG_PATTERN = r"(?i)\A(\d{1,6}) (minute|hour)s?\z"


@dataclass(frozen=True)
class HighWaterMark:
    """The last consumed position in a change log: a capture time and optional sequence number.

    The sequence number detects late-arriving changes, captured before the mark but landed after it.
    """

    consumed_at: datetime
    last_seq: int | None = None

    def pending(self) -> Column:
        is_newer = col("_cdc_timestamp") > clock.timestamp_lit(self.consumed_at)
        return (
            is_newer
            if self.last_seq is None
            else is_newer | (col("_cdc_seq") > self.last_seq)
        )


def change_backlog(
    logs: Mapping[str, DataFrame],
    watermarks: Mapping[str, HighWaterMark],
    as_of: datetime,
    retention: timedelta = STREAM_RETENTION,
) -> DataFrame:
    """Summarize pending changes per log. A log is stale if unconsumed for over ``retention``."""

    def summarize_backlog(log: DataFrame, watermark: HighWaterMark) -> DataFrame:
        stale_after = watermark.consumed_at + retention
        return log.filter(watermark.pending()).agg(
            clock.timestamp_lit(watermark.consumed_at).alias("consumed_at"),
            count("*").alias("pending_changes"),
            (count("*") > 0).alias("has_data"),
            F.min("_cdc_timestamp").alias("oldest_pending"),
            clock.timestamp_lit(stale_after).alias("stale_after"),
            lit(as_of > stale_after).alias("is_stale"),
        )

    return union_with_label(
        {name: summarize_backlog(log, watermarks[name]) for name, log in logs.items()}
    )


def cdc_capture_lag(
    logs: Mapping[str, DataFrame], target_seconds: int = CAPTURE_TARGET_SECONDS
) -> DataFrame:
    """Report the lag from source update to capture per log and month, ignoring duplicates."""
    deduplicated_logs = {
        name: log.filter(isnotnull("updated_at"))
        .select("_cdc_seq", "_cdc_timestamp", "updated_at")
        .dropDuplicates(["_cdc_seq"])
        for name, log in logs.items()
    }
    lag = clock.elapsed_seconds("updated_at", "_cdc_timestamp")
    change_count = count("*")
    missed_count = count_if(lag >= target_seconds)
    return (
        union_with_label(deduplicated_logs)
        .groupBy(
            "table_name", clock.month_start("_cdc_timestamp").alias("capture_month")
        )
        .agg(
            change_count.alias("change_count"),
            mean(lag).alias("avg_lag_seconds"),
            F.max(lag).cast("double").alias("max_lag_seconds"),
            missed_count.alias("missed_count"),
            percent(change_count - missed_count, change_count).alias("on_time_pct"),
        )
    )


def table_freshness(
    refresh_log: DataFrame,
    as_of: datetime,
    stale_after_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Report each maintained table's last refresh, next scheduled refresh and freshness status."""
    table_keys = ["table_schema", "table_name"]
    last_refresh = col("last_refresh_time")
    lag_value = regexp_extract("target_lag", _TARGET_LAG_PATTERN, 1).try_cast("int")
    is_hours = regexp_extract("target_lag", _TARGET_LAG_PATTERN, 2).rlike("(?i)hour")
    lag_minutes = lag_value * when(is_hours, 60).otherwise(1)
    elapsed_minutes = clock.minutes_between(last_refresh, clock.timestamp_lit(as_of))
    return first_per_group(refresh_log, table_keys, [last_refresh.desc()]).select(
        *table_keys,
        "refresh_mode",
        "warehouse",
        "target_lag",
        "data_timestamp",
        last_refresh,
        timestamp_add("MINUTE", lag_minutes, last_refresh).alias("next_refresh_time"),
        elapsed_minutes.alias("minutes_since_refresh"),
        when(elapsed_minutes > stale_after_minutes, "STALE")
        .otherwise("FRESH")
        .alias("freshness"),
    )


def latency_report(
    history: DataFrame, target_ms: int = 100, target_pct: int = 95
) -> DataFrame:
    """Report the latency of successful dashboard queries, per panel and overall.

    The overall row has a null ``query_name``. Percentiles are exact: percentile p of n sorted
    latencies is the value at zero-based index floor(n * p / 100). They are computed from a
    per-millisecond histogram, so window partition size depends on the range of latencies rather
    than the number of queries.
    """
    ms, query_count = col("ms"), col("count")
    success_latency = when(
        col("execution_status") == "SUCCESS", col("total_elapsed_time")
    )
    histogram = (
        history.filter(isnotnull("query_name"))
        .select("query_name", success_latency.alias("ms"))
        .groupingSets([["query_name", "ms"], ["ms"]], "query_name", "ms")
        .count()
    )
    empty_overall = create_literal_df(
        history.sparkSession, [{"count": 0}], "count bigint"
    )

    panel_window = Window.partitionBy("query_name")
    success_count = when(ms.isNotNull(), query_count)
    cumulative = histogram.unionByName(
        empty_overall, allowMissingColumns=True
    ).withColumns(
        {
            "up_to": F.sum(success_count).over(panel_window.orderBy(ms)),
            "n": F.sum(success_count).over(panel_window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(when(col("up_to") * 100 > col("n") * pct, ms))

    lower_median = F.min(when(col("up_to") * 2 >= col("n"), ms))
    pct_under_target = percent(
        total(when(ms < target_ms, query_count)), F.sum(success_count)
    )
    return cumulative.groupBy("query_name").agg(
        F.sum(query_count).alias("total_queries"),
        total(success_count).alias("successful_queries"),
        (F.sum(query_count) - total(success_count)).alias("failed_queries"),
        ratio(
            F.sum(ms.cast("decimal(19,0)") * query_count), F.sum(success_count)
        ).alias("mean_ms"),
        (lower_median / 2 + percentile(50) / 2).alias("median_ms"),
        F.min(ms).alias("min_ms"),
        F.max(ms).alias("max_ms"),
        percentile(95).alias("p95_ms"),
        percentile(99).alias("p99_ms"),
        pct_under_target.alias(f"pct_under_{target_ms}ms"),
        (pct_under_target >= target_pct).alias("target_met"),
    )
