"""Reconstruct current and point-in-time record state from change data capture (CDC) logs.

Changes can be late, duplicated or out of order, so nothing here depends on row order in the log.
A record's changes are ordered by capture timestamp, then by ingestion sequence number.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    create_map,
    desc,
    explode,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from wardlake.functions.clock import timestamp_lit
from wardlake.functions.numbers import first_match
from wardlake.operators.skew import first_per_group, semi_join_keys, ordered_prefix_scan
from wardlake.session import materialize
from wardlake.sources.schemas import CDC_COLUMNS, Entity

LIVE_OPERATIONS = ("INSERT", "UPDATE")
OPERATIONS = (*LIVE_OPERATIONS, "DELETE")
CHANGE_ORDER = ("_cdc_timestamp", "_cdc_seq")


def is_live() -> Column:
    """Return whether a change is an INSERT or UPDATE."""
    return col("_cdc_operation").isin(*LIVE_OPERATIONS)


def get_latest_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, including DELETEs. Safe to apply incrementally."""
    return first_per_group(log, keys, [desc(name) for name in CHANGE_ORDER])


def cdc_current_state(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each record that has not been deleted."""
    return get_latest_changes(log, keys).filter(is_live())


def filter_current_state(
    log: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the current rows matching ``condition`` without sorting the full log.

    The predicate cannot be pushed down, because a later change may no longer match it. However,
    changes captured before the first match are irrelevant. That bound is converted to a sequence
    number, which Spark can use to skip Parquet row groups, unlike a TIMESTAMP_NTZ. A query about
    the last day therefore reads only a few time columns from earlier years.
    """
    timestamp = col("_cdc_timestamp")
    seq = col("_cdc_seq")
    min_timestamp = log.filter(condition).agg(F.min(timestamp)).scalar()
    min_seq = log.filter(timestamp >= min_timestamp).agg(F.min(seq)).scalar()
    recent_changes = log.filter(seq >= min_seq)
    return cdc_current_state(recent_changes, keys).filter(condition)


def filter_current_state_selective(
    log: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the current rows matching ``condition``, sorting only records that ever matched."""
    candidate_keys = materialize(log.filter(condition).select(*keys).distinct())
    return cdc_current_state(semi_join_keys(log, candidate_keys), keys).filter(
        condition
    )


def build_record_history(log: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history: one row per record version, with a half-open validity interval.

    A DELETE closes the current version without opening a new one.
    """
    changes = ordered_prefix_scan(
        get_latest_changes(log, ["_cdc_seq"]),
        [key],
        CHANGE_ORDER,
        running={"version": is_live().cast("long")},
        following={"valid_to": col("_cdc_timestamp")},
    )
    return changes.filter(is_live()).select(
        *(name for name in log.columns if name not in CDC_COLUMNS),
        "version",
        col("_cdc_timestamp").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def get_states_as_of(
    log: DataFrame, key: str, timestamps: Sequence[datetime], as_of_col: str
) -> DataFrame:
    """Return a snapshot of the records at each of ``timestamps``, identified by ``as_of_col``.

    The log is read once. Each record's latest change is kept for each period between consecutive
    timestamps, then forward-filled until the next period in which the record changed.
    """
    cutoffs = [timestamp_lit(timestamp) for timestamp in sorted(set(timestamps))]
    captured_at = col("_cdc_timestamp")
    period = first_match(
        [(captured_at <= cutoff, index) for index, cutoff in enumerate(cutoffs)]
    )
    latest_per_period = get_latest_changes(
        log.filter(captured_at <= cutoffs[-1]).withColumn("_period", period),
        [key, "_period"],
    )
    end_period = lead("_period", default=len(cutoffs)).over(
        Window.partitionBy(key).orderBy("_period")
    )
    valid_at = F.slice(
        array(*cutoffs), col("_period") + 1, col("_until") - col("_period")
    )
    return (
        latest_per_period.withColumn("_until", end_period)
        .filter(is_live())
        .withColumn(as_of_col, explode(valid_at))
        .drop("_period", "_until", *CDC_COLUMNS)
    )


def to_insert_log(records: DataFrame, as_of: datetime) -> DataFrame:
    """Convert a full extract to a change log with an INSERT at ``as_of`` for every record.

    Sequence numbers are negative so that changes ingested later are not mistaken for duplicates.
    """
    return records.withColumns(
        {
            "_cdc_timestamp": timestamp_lit(as_of),
            "_cdc_operation": lit("INSERT"),
            "_cdc_seq": -1 - monotonically_increasing_id(),
        }
    )


def rejection_reason(entity: Entity) -> Column:
    """Return a change's rejection reason, or null if valid. A DELETE payload needs only its ID."""
    operation = col("_cdc_operation")
    return first_match(
        [
            (operation.isNull() | ~operation.isin(*OPERATIONS), "unknown operation"),
            (is_live() & isnull("patient_id"), "no patient"),
            (isnull(entity.key), "no record id"),
            (isnull("_cdc_timestamp") | isnull("_cdc_seq"), "no capture position"),
        ]
    )


def count_change_outcomes(log: DataFrame, entity: Entity) -> DataFrame:
    """Count a log's accepted, rejected and duplicate rows for each operation."""
    outcome = when(rejection_reason(entity).isNull(), "accepted").otherwise("rejected")
    changes = log.groupBy(
        *CHANGE_ORDER,
        col(entity.key).alias("record_id"),
        col("_cdc_operation").alias("operation"),
        outcome.alias("first_copy"),
    ).count()
    outcome_counts = create_map("first_copy", lit(1), lit("repeat"), col("count") - 1)
    return (
        changes.select("*", explode(outcome_counts).alias("verdict", "rows"))
        .filter(col("rows") > 0)
        .groupBy("operation", "verdict")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("record_id").alias("record_count"),
            F.min("_cdc_timestamp").alias("first_change"),
            F.max("_cdc_timestamp").alias("last_change"),
        )
    )
