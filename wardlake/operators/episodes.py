"""Readmission episodes, built from the curated encounters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardlake.functions import clock
from wardlake.functions.clinical import is_discharged, is_stay
from wardlake.operators.components import connected_components
from wardlake.operators.readmissions import READMISSION_DAYS
from wardlake.operators.skew import salted_join, with_group_totals
from wardlake.session import materialize


def readmission_episodes(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Group each patient's stays into readmission episodes.

    A stay is linked to every stay that begins within ``days`` after its discharge. These pairs are
    never enumerated, because their number is quadratic in a patient's stays. Instead, all stays in
    one readmission window are grouped, and windows that share a stay are merged into a block. Each
    stay then contributes at most one edge, from the block containing its admission to the block
    that follows its discharge.
    """
    stays = materialize(
        encounters.filter(is_stay())
        .dropna(subset=["patient_id", "encounter_date"])
        .select(
            "encounter_id",
            "patient_id",
            col("encounter_date").alias("arrived"),
            when(is_discharged(), col("discharge_date")).alias("discharged"),
        )
    )
    block_assignments = materialize(
        _assign_blocks(stays, _build_event_calendar(stays, days))
    )
    stay_blocks = block_assignments.select(
        "encounter_id",
        "patient_id",
        "arrived",
        coalesce("begins_in", "leads_to").alias("block"),
    )
    stays_with_roots = salted_join(
        stay_blocks.dropna(subset="block"),
        _find_block_roots(block_assignments),
        ["patient_id", "block"],
        "left",
    )
    episodes = with_group_totals(
        materialize(stays_with_roots.withColumn("root", coalesce("root", "block"))),
        ["patient_id", "root"],
        F.min("encounter_id").alias("episode_id"),
        count("*").alias("episode_stays"),
        F.min("arrived").alias("episode_start"),
    )
    singleton_episodes = stay_blocks.filter(isnull("block")).select(
        "encounter_id",
        "patient_id",
        col("encounter_id").alias("episode_id"),
        lit(1).cast("long").alias("episode_stays"),
        col("arrived").alias("episode_start"),
    )
    return singleton_episodes.unionByName(episodes.select(*singleton_episodes.columns))


def _build_event_calendar(stays: DataFrame, days: int) -> DataFrame:
    """Build one row per patient and day with an admission or discharge.

    ``block`` is the block of that day's admissions, identified by its first day. An admission
    belongs to it if an earlier readmission window covers the whole day (``in_window``), or if it
    follows ``first_discharge``. ``next_block`` is the block of the next admission day, if that day
    is within the readmission window of a discharge on this day.

    Events are aggregated by day first, so window partition size is bounded by the number of days
    regardless of the number of stays.
    """
    admissions = stays.select("patient_id", "arrived")
    discharges = stays.select("patient_id", "discharged").dropna()
    daily_events = (
        admissions.unionByName(discharges, allowMissingColumns=True)
        .groupBy(
            "patient_id",
            clock.epoch_day(coalesce("arrived", "discharged")).alias("day"),
        )
        .agg(
            F.max("arrived").alias("last_arrival"),
            F.min("discharged").alias("first_discharge"),
        )
    )

    day = col("day")
    has_admissions = isnotnull("last_arrival")
    patient_window = Window.partitionBy("patient_id")
    preceding_window = patient_window.orderBy(day).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = patient_window.orderBy(day).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following_window = patient_window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    window_end = when(isnotnull("first_discharge"), day + days)
    open_until = F.max(window_end).over(preceding_window)
    # Latest end day of the readmission windows that contain this day's last admission.
    covering_window_end = when(
        col("first_discharge") < col("last_arrival"), window_end
    ).when(has_admissions, col("open_until"))
    continues_block = coalesce(
        F.max(covering_window_end).over(preceding_window) >= day, lit(False)
    )
    next_admission = F.min(when(has_admissions, struct("day", "block"))).over(
        following_window
    )
    return (
        daily_events.withColumn("open_until", open_until)
        .withColumn("opens_block", has_admissions & ~continues_block)
        .withColumn("block", F.max(when(col("opens_block"), day)).over(running_window))
        .withColumn("next", next_admission)
        .select(
            *daily_events.columns,
            "block",
            (col("open_until") >= day).alias("in_window"),
            when(col("next.day") <= day + days, col("next.block")).alias("next_block"),
        )
    )


def _assign_blocks(stays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Assign each stay its admission block (``begins_in``) and readmission block (``leads_to``).

    Either is null if the stay has no such block.
    """
    events = stays.unpivot(
        ["encounter_id", "patient_id"], ["arrived", "discharged"], "event", "moment"
    ).dropna(subset="moment")
    event_time = col("moment")
    block = col("block")
    joined = salted_join(
        events.withColumn("day", clock.epoch_day(event_time)),
        calendar,
        ["patient_id", "day"],
    )
    is_admission = col("event") == "arrived"
    in_window = col("in_window") | (event_time > col("first_discharge"))
    readmission_block = when(event_time < col("last_arrival"), block).otherwise(
        col("next_block")
    )
    return joined.groupBy("encounter_id", "patient_id").agg(
        F.max(when(is_admission, event_time)).alias("arrived"),
        F.max(when(is_admission & in_window, block)).alias("begins_in"),
        F.max(when(~is_admission, readmission_block)).alias("leads_to"),
    )


def _find_block_roots(block_assignments: DataFrame) -> DataFrame:
    """Map each non-root block to its ``root``, the earliest block in its connected component."""

    def build_node(block_col: str) -> Column:
        return struct("patient_id", col(block_col).alias("block")).alias(block_col)

    edges = block_assignments.filter("begins_in != leads_to").select(
        build_node("begins_in"), build_node("leads_to")
    )
    return connected_components(edges).select(
        "node.*", col("component.block").alias("root")
    )
