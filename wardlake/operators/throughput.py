"""Volume and turnaround metrics for providers, facilities and laboratories."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile,
    percentile_approx,
    when,
    xxhash64,
)

from wardlake.functions import clock
from wardlake.functions.numbers import percent, ratio, total

DELAYED_AFTER_HOURS = 24

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_SKETCH_SIZE_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def in_last_quarter(column: str, as_of: datetime) -> Column:
    """Match timestamps from midnight three months before ``as_of``, with no upper bound."""
    return col(column) >= clock.midnight(as_of, months_back=3)


def provider_performance(
    encounters: DataFrame, as_of: datetime, top_n: int = 50
) -> DataFrame:
    """Return the top providers by patients seen in the last three months, with admission rates."""
    admissions = count_if(col("status") == "ADMITTED")
    duration = clock.minutes_between("encounter_date", "discharge_date")
    return (
        encounters.filter(
            isnotnull("provider_id") & in_last_quarter("encounter_date", as_of)
        )
        .groupBy("provider_id")
        .agg(
            count_distinct("patient_id").alias("unique_patients_seen"),
            count("*").alias("total_encounters"),
            avg(duration).alias("avg_encounter_duration_min"),
            admissions.alias("admissions"),
            percent(admissions, count("*")).alias("admission_rate_pct"),
        )
        .orderBy(desc("unique_patients_seen"), "provider_id")
        .limit(top_n)
    )


def lab_turnaround(
    labs: DataFrame, as_of: datetime, min_tests: int = 100, top_n: int = 20
) -> DataFrame:
    """Return the slowest lab tests of the last three months by mean hours from draw to result.

    Tests with fewer than ``min_tests`` results are excluded. Percentiles are exact and computed
    from an hourly histogram, whose size scales with the time range rather than the row count.
    """
    hours, frequency = col("hours"), col("count")
    histogram = (
        labs.filter(in_last_quarter("test_date", as_of) & isnotnull("result_date"))
        .groupBy(
            "test_name", clock.hours_between("test_date", "result_date").alias("hours")
        )
        .count()
    )
    percentiles = percentile(hours, [0.5, 0.95], frequency)
    delayed_count = total(when(hours > DELAYED_AFTER_HOURS, frequency))
    return (
        histogram.groupBy("test_name")
        .agg(
            F.sum(frequency).alias("test_count"),
            ratio(F.sum(hours * frequency), F.sum(frequency)).alias(
                "avg_turnaround_hours"
            ),
            percentiles[0].alias("median_turnaround_hours"),
            percentiles[1].alias("p95_turnaround_hours"),
            delayed_count.alias("delayed_count"),
            percent(delayed_count, F.sum(frequency)).alias("delayed_pct"),
        )
        .filter(col("test_count") >= min_tests)
        .orderBy(desc("avg_turnaround_hours"), asc_nulls_last("test_name"))
        .limit(top_n)
    )


def approx_lab_turnaround(labs: DataFrame) -> DataFrame:
    """Compute approximate percentiles of minutes from draw to result, per laboratory and test."""
    minutes = clock.minutes_between("test_date", "result_date")
    percentiles = percentile_approx(minutes, [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return (
        labs.dropna(subset=["test_date", "result_date"])
        .groupBy("lab_facility_id", "test_code")
        .agg(
            count("*").alias("test_count"),
            percentiles[0].alias("p50_minutes"),
            percentiles[1].alias("p95_minutes"),
            percentiles[2].alias("p99_minutes"),
        )
    )


def patient_sketches(encounters: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient IDs per facility and month."""
    # Hash the ID first because the sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("patient_id"), _SKETCH_SIZE_BITS)
    return (
        encounters.dropna(subset=["facility_id", "patient_id", "encounter_date"])
        .groupBy(
            "facility_id", clock.month_start("encounter_date").alias("encounter_month")
        )
        .agg(count("*").alias("encounter_count"), patient_sketch.alias("patients"))
    )


def approx_unique_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per facility and month from sketches. Null keys mark totals."""
    return sketches.cube("facility_id", "encounter_month").agg(
        F.sum("encounter_count").alias("encounter_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )
