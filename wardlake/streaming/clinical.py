"""Streaming clinical views: the emergency department census and critical lab alerts.

Both use stateful deduplication. By default the state never expires, so changes are processed no
matter how late they arrive; use the RocksDB state store, as ``build_session`` does. A
``watermark`` such as "2 hours" bounds the state, at the cost of dropping changes whose CDC
timestamp trails the latest one by more than that delay.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    spark_partition_id,
    timestamp_add,
    upper,
)
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.clock import hour_start
from wardlake.operators.cdc import is_live
from wardlake.operators.dashboard import (
    ALERT_DETAILS,
    alerts_with_contacts,
    is_critical,
)
from wardlake.operators.skew import semi_join_keys
from wardlake.sources.tables import Table
from wardlake.streaming.sinks import (
    ALERT_LAG,
    CountTable,
    Lag,
    StreamTable,
    bind_inputs,
)

FRESH_HOURS = 24

_SALT_BUCKETS = 256


def _deduplicate_stream(
    changes: DataFrame, columns: Sequence[str], watermark: str | None
) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the first batch that contains it."""
    if watermark is not None:
        event_time = col("_cdc_timestamp").cast("timestamp").alias("_captured")
        watermarked_df = changes.select(*columns, event_time).withWatermark(
            "_captured", watermark
        )
        return watermarked_df.dropDuplicatesWithinWatermark(list(columns)).drop(
            "_captured"
        )
    # Deduplicate within salt buckets first so that a hot key doesn't overload a single task.
    salted_df = changes.select(
        *columns, (spark_partition_id() % _SALT_BUCKETS).alias("_slice")
    )
    return salted_df.dropDuplicates().drop("_slice").dropDuplicates()


def census_table(spark: SparkSession, path: str) -> CountTable:
    """Return the census table: ``ed_visits`` and ``unique_patients`` per ``census_hour``."""
    return CountTable(spark, path, ["census_hour"])


def stream_ed_census(
    encounters: DataFrame,
    table: CountTable,
    lag: Lag = ALERT_LAG,
    watermark: str | None = None,
) -> StreamingQuery:
    """Maintain exact hourly counts of emergency visits and distinct patients.

    An encounter or patient increments an hour's count the first time it appears in that hour. State
    is keyed by hour and ID, so a busy hour is distributed across tasks rather than held as one set.
    """
    bind_inputs(table.path, encounters)
    measures = {"ed_visits": "encounter_id", "unique_patients": "patient_id"}
    unpivoted_df = (
        encounters.filter(col("_cdc_operation") == "INSERT")
        .filter((upper("encounter_type") == "EMERGENCY") & isnotnull("encounter_date"))
        .unpivot(
            [hour_start("encounter_date").alias("census_hour"), "_cdc_timestamp"],
            [col(column).alias(measure) for measure, column in measures.items()],
            "measure",
            "member",
        )
        .filter(isnotnull("member"))
    )
    deduped_df = _deduplicate_stream(
        unpivoted_df, ["census_hour", "measure", "member"], watermark
    )
    increments = [
        (col("measure") == measure).cast("long").alias(measure) for measure in measures
    ]
    return table.follow(deduped_df.select("census_hour", *increments), lag)


def stream_critical_alerts(
    labs: DataFrame,
    load_patients: Callable[[], DataFrame],
    table: StreamTable,
    lag: Lag = ALERT_LAG,
    watermark: str | None = None,
    patient_changes: DataFrame | None = None,
) -> StreamingQuery:
    """Emit one alert per recent critical lab result, as soon as its patient record exists.

    Duplicates are ignored, a corrected value emits a new alert, and alerts are never retracted.
    ``load_patients`` is called on each batch to get the patient table, and results with no matching
    patient are retried in every later batch. If the ``patient_changes`` stream is provided, a new
    patient record also triggers a batch.
    """
    bind_inputs(table.path, labs)
    columns = ["lab_result_id", "patient_id", *ALERT_DETAILS]
    is_recent = col("test_date") >= timestamp_add(
        "HOUR", lit(-FRESH_HOURS), "_cdc_timestamp"
    )
    deduped_df = _deduplicate_stream(
        labs.filter(is_live() & is_critical() & is_recent), columns, watermark
    )
    if patient_changes is not None:
        empty_trigger_df = patient_changes.select("patient_id").filter(lit(False))
        deduped_df = deduped_df.unionByName(empty_trigger_df, allowMissingColumns=True)
    attempts_table = Table(table.spark, f"{table.path}/attempted_results")

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        """Build alerts, saving the lab results first so that a crash in between loses none."""
        if attempts_table.exists() and table.exists():
            attempted_df = attempts_table.read()
            alerted_df = semi_join_keys(
                table.read(), attempted_df.select("lab_result_id")
            )
            batch_df = batch_df.unionByName(
                attempted_df.subtract(alerted_df.select(*columns))
            ).distinct()
        results = attempts_table.replace(batch_df)
        return alerts_with_contacts(
            results, semi_join_keys(load_patients(), results.select("patient_id"))
        )

    return table.follow(deduped_df, lag, build_alerts)
