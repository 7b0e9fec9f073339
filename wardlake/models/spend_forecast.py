"""Spend forecasting and anomaly detection based on each warehouse's weekly seasonality.

The model is a table with an expected value and an alert threshold per warehouse and weekday. It
uses medians, so the spikes it is meant to detect don't inflate the baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    try_divide,
    weekday,
    when,
)

from wardlake.session import materialize

MIN_TRAINING_DAYS = 14

# Weights decay exponentially with age, measured from the warehouse's latest day, so the forecast
# adapts to workload changes. Weights are integers of at least 1, so every day contributes.
HALF_LIFE_DAYS = 84
_MAX_WEIGHT = 1024

# A weekday with fewer samples falls back to the seasonal index pooled across all warehouses.
_MIN_WEEKDAY_SAMPLES = 3

# The alert margin is four robust standard deviations, clamped to these fractions of the forecast.
_MARGIN_STDDEVS = 4
_MARGIN_BOUNDS = (0.25, 1.25)
_MAD_TO_STDDEV = 1.4826


def fit_spend_model(daily_spend: DataFrame) -> DataFrame:
    """Fit the model on daily rows of ``warehouse_name``, ``usage_date`` and ``credits``."""
    profile = materialize(_compute_weekday_profile(daily_spend))
    level = col("level")
    weekday_median = col("usual")

    # One row per weekday. Decimal sums are order-independent, which keeps the model reproducible.
    seasonal_index = try_divide(weekday_median, level)
    pooled = profile.groupBy("weekday").agg(
        avg(
            when(seasonal_index.between(0, 7), seasonal_index.cast("decimal(9,6)"))
        ).alias("share")
    )
    expected = coalesce(weekday_median, level * col("share"), level)
    min_margin, max_margin = map(lit, _MARGIN_BOUNDS)
    raw_margin = col("error") * _MAD_TO_STDDEV * _MARGIN_STDDEVS
    margin = greatest(least(raw_margin, max_margin), min_margin)
    return profile.join(broadcast(pooled), "weekday").select(
        "warehouse_name",
        "weekday",
        expected.alias("expected_credits"),
        (expected + F.abs(expected) * margin).alias("upper_credits"),
    )


def _compute_weekday_profile(daily_spend: DataFrame) -> DataFrame:
    """Return seven rows per warehouse: overall median, weekday median and median relative error."""
    warehouse_window = Window.partitionBy("warehouse_name")
    weekday_window = Window.partitionBy("warehouse_name", "weekday")
    age_days = datediff(F.max("usage_date").over(warehouse_window), "usage_date")
    weighted = daily_spend.withColumns(
        {
            "weekday": weekday("usage_date"),
            "days": count("*").over(warehouse_window),
            "weight": floor(_MAX_WEIGHT * F.pow(0.5, age_days / HALF_LIFE_DAYS)) + 1,
        }
    ).filter(col("days") >= MIN_TRAINING_DAYS)

    spend = col("credits").cast("double")
    median = percentile(spend, 0.5, col("weight"))
    has_enough_samples = count("*").over(weekday_window) >= _MIN_WEEKDAY_SAMPLES
    error = F.abs(try_divide(spend, coalesce("usual", "level")) - 1)
    medians = array(
        *(F.max(when(col("weekday") == day, col("usual"))) for day in range(7))
    )
    return (
        weighted.withColumn("level", median.over(warehouse_window))
        .withColumn("usual", when(has_enough_samples, median.over(weekday_window)))
        .groupBy("warehouse_name", "level")
        .agg(
            percentile(error, 0.5, col("weight")).alias("error"), medians.alias("week")
        )
        .select(
            "warehouse_name",
            "level",
            "error",
            posexplode("week").alias("weekday", "usual"),
        )
    )


def score_spend(daily_spend: DataFrame, model: DataFrame) -> DataFrame:
    """Compare each modelled warehouse's daily spend with its forecast and alert threshold."""
    return (
        daily_spend.withColumn("weekday", weekday("usage_date"))
        .join(model, ["warehouse_name", "weekday"])
        .select(
            "warehouse_name",
            "usage_date",
            "credits",
            "expected_credits",
            "upper_credits",
            (col("credits") > col("upper_credits")).alias("is_anomaly"),
        )
    )
