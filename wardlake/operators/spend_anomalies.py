"""Cost anomaly detection against each warehouse's recent daily baseline."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    stddev_samp,
)

from wardlake.functions import clock
from wardlake.functions.numbers import decimal_lit, first_match, ratio
from wardlake.functions.pricing import CREDIT_PRICE_USD, credits_to_usd
from wardlake.operators.periods import filter_since
from wardlake.operators.spend import daily_credits

BASELINE_DAYS = 30

# Maps each z-score threshold (exclusive) to its severity level.
SEVERITIES = {3: "CRITICAL", 2: "HIGH", 1.5: "MODERATE"}
ALERT_Z_SCORE = 2
ALERT_TYPE = "COST_ANOMALY"


def cost_baseline(
    metering: DataFrame, as_of: datetime, price: float = CREDIT_PRICE_USD
) -> DataFrame:
    """Compute the mean and standard deviation of daily credits per warehouse.

    Idle days are excluded rather than counted as zero.
    """
    recent_metering = filter_since(
        metering, clock.midnight(as_of, days_back=BASELINE_DAYS)
    )
    return (
        daily_credits(recent_metering)
        .groupBy("warehouse_name")
        .agg(
            avg("credits").cast("decimal(18,4)").alias("avg_daily_credits"),
            stddev_samp("credits").cast("decimal(18,4)").alias("stddev_daily_credits"),
            (avg("credits") * decimal_lit(price))
            .cast("decimal(18,2)")
            .alias("avg_daily_cost_usd"),
            clock.timestamp_lit(as_of).alias("baseline_calculated_at"),
        )
    )


def _select_baseline_stats(baseline: DataFrame) -> DataFrame:
    return baseline.select(
        "warehouse_name",
        col("avg_daily_credits").alias("baseline_avg"),
        col("stddev_daily_credits").alias("baseline_stddev"),
        col("avg_daily_cost_usd").alias("baseline_cost_usd"),
    )


def _z_score(credits_col: str) -> Column:
    return ratio(col(credits_col) - col("baseline_avg"), col("baseline_stddev"))


def _exceeds_baseline(credits_col: str, z_threshold: float) -> Column:
    """Check whether the z-score is strictly above ``z_threshold``.

    Uses decimal arithmetic so floating-point error cannot push a boundary value over the threshold.
    """
    stddev = col("baseline_stddev")
    return (stddev > 0) & (
        col(credits_col) - col("baseline_avg") > stddev * decimal_lit(z_threshold)
    )


def _classify_deviation(
    credits_col: str, labels: Mapping[float, str], default: str | None = None
) -> Column:
    cases = [
        (_exceeds_baseline(credits_col, threshold), label)
        for threshold, label in labels.items()
    ]
    return first_match(cases, default)


def classify_daily_spend(daily_usage: DataFrame, baseline: DataFrame) -> DataFrame:
    """Assign a z-score and severity to each row of ``daily_credits``.

    Warehouses with a zero or null standard deviation are always classified as NORMAL.
    """
    return daily_usage.join(
        _select_baseline_stats(baseline), "warehouse_name", "left"
    ).select(
        "warehouse_name",
        "usage_date",
        "credits",
        "baseline_avg",
        "baseline_stddev",
        _z_score("credits").alias("z_score"),
        _classify_deviation("credits", SEVERITIES, "NORMAL").alias("severity"),
    )


def cost_anomalies(
    metering: DataFrame,
    baseline: DataFrame,
    as_of: datetime,
    price: float = CREDIT_PRICE_USD,
) -> DataFrame:
    """Return warehouses whose credit usage since midnight exceeds a ``SEVERITIES`` threshold."""
    labels = {
        threshold: f"{severity} ANOMALY ({threshold}σ+)"
        for threshold, severity in SEVERITIES.items()
    }
    cost = credits_to_usd(col("credits_today"), price)
    return (
        filter_since(metering, clock.midnight(as_of))
        .groupBy("warehouse_name")
        .agg(F.sum("credits_used").alias("credits_today"))
        .join(_select_baseline_stats(baseline), "warehouse_name")
        .filter(_exceeds_baseline("credits_today", min(SEVERITIES)))
        .select(
            "warehouse_name",
            "credits_today",
            "baseline_avg",
            "baseline_stddev",
            _z_score("credits_today").alias("z_score"),
            _classify_deviation("credits_today", labels).alias("anomaly_severity"),
            cost.alias("cost_today_usd"),
            "baseline_cost_usd",
            (cost - col("baseline_cost_usd")).alias("cost_variance_usd"),
        )
    )


def cost_alerts(anomalies: DataFrame, as_of: datetime) -> DataFrame:
    """Return one unacknowledged alert if any anomaly is high or critical, otherwise no rows.

    The alert ID is derived from ``as_of`` so that reruns can deduplicate on it.
    """
    anomaly_count = col("anomaly_count")
    message = (
        f"COST ANOMALY DETECTED: %d warehouse(s) over {ALERT_Z_SCORE}σ above baseline"
    )
    return (
        anomalies.agg(
            count_if(_exceeds_baseline("credits_today", ALERT_Z_SCORE)).alias(
                "anomaly_count"
            )
        )
        .filter(anomaly_count > 0)
        .select(
            lit(f"{ALERT_TYPE}@{as_of.isoformat()}").alias("alert_id"),
            clock.timestamp_lit(as_of).alias("alert_timestamp"),
            lit(ALERT_TYPE).alias("alert_type"),
            format_string(message, anomaly_count).alias("alert_message"),
            anomaly_count,
            lit(False).alias("acknowledged"),
            lit(None).cast("string").alias("acknowledged_by"),
            lit(None).cast("timestamp_ntz").alias("acknowledged_at"),
        )
    )


def cost_spikes(
    metering: DataFrame, as_of: datetime, price: float, multiplier: float = 2
) -> DataFrame:
    """Return days in the last 30 when a warehouse used over ``multiplier`` times its daily mean."""
    daily_usage = daily_credits(
        filter_since(metering, clock.days_ago(as_of, BASELINE_DAYS))
    )
    warehouse_window = Window.partitionBy("warehouse_name")
    credits = col("credits")
    avg_credits = ratio(col("all_credits"), col("days"))
    return (
        daily_usage.withColumns(
            {
                "all_credits": F.sum(credits).over(warehouse_window),
                "days": count("*").over(warehouse_window),
                "spread": stddev_samp(credits).over(warehouse_window),
            }
        )
        .filter(credits * col("days") > col("all_credits") * decimal_lit(multiplier))
        .select(
            *daily_usage.columns,
            credits_to_usd(credits, price).alias("cost_usd"),
            avg_credits.alias("avg_credits"),
            coalesce(ratio(credits - avg_credits, col("spread")), lit(0.0)).alias(
                "z_score"
            ),
        )
    )
