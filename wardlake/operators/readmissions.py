"""Hospital readmissions, computed from the curated tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    timestamp_add,
    when,
)

from wardlake.functions import clock
from wardlake.functions.clinical import is_discharged, is_stay
from wardlake.functions.text import patient_name
from wardlake.operators.skew import find_hot_keys, salted_join
from wardlake.operators.timeline import (
    get_visit_positions,
    visit_timeline,
    count_visits_before,
)
from wardlake.session import materialize

READMISSION_DAYS = 30

# Approximate maximum rows per join key on each side of the discharge-to-visit join.
BLOCK_SIZE = 500

# A patient with more than this many blocks of visits in six months is treated as a hot key.
HOT_PATIENT_BLOCKS = 4


def readmission_window(
    discharge_time: Column, days: int = READMISSION_DAYS
) -> dict[str, Column]:
    """Return the half-open interval from just after discharge to end of day ``days`` later."""
    return {
        "window_start": timestamp_add("MICROSECOND", lit(1), discharge_time),
        "window_end": clock.day_start(discharge_time, days + 1),
    }


def in_last_half_year(as_of: datetime) -> Column:
    """Check whether an encounter began or ended on or after the day six months before ``as_of``."""
    start = clock.midnight(as_of, months_back=6)
    return (col("encounter_date") >= start) | (col("discharge_date") >= start)


def readmissions(
    encounters: DataFrame,
    patients: DataFrame,
    as_of: datetime,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Pair each discharge in the last six months with every visit, of any type, in its window.

    Most patients use a binned range join. Hot patients are joined by timeline position instead, so
    the cost scales with the number of output pairs however densely their visits are clustered.
    """
    discharge_time = col("discharge_date")
    is_index_stay = (
        is_stay()
        & is_discharged()
        & (discharge_time >= clock.midnight(as_of, months_back=6))
    )
    recent_encounters = materialize(
        encounters.filter(in_last_half_year(as_of) & isnotnull("patient_id")).select(
            "patient_id",
            "encounter_id",
            "encounter_date",
            "diagnosis_code",
            when(is_index_stay, discharge_time).alias("initial_discharge"),
        )
    )
    demographics = patients.select(
        "patient_id", patient_name(), clock.age(as_of).alias("age")
    )
    hot_keys = find_hot_keys(
        recent_encounters, ["patient_id"], HOT_PATIENT_BLOCKS * BLOCK_SIZE
    ).collect()
    is_hot = col("patient_id").isin([row.patient_id for row in hot_keys])
    pairs = _range_join_by_period(recent_encounters.filter(~is_hot), demographics, days)
    if hot_keys:
        hot_pairs = _range_join_by_timeline(
            recent_encounters.filter(is_hot), demographics.filter(is_hot), days
        )
        pairs = pairs.unionByName(hot_pairs)
    return pairs.select(
        *demographics.columns,
        "initial_encounter_id",
        "readmit_encounter_id",
        "initial_discharge",
        "readmit_date",
        (col("readmit_day") - col("discharge_day"))
        .cast("long")
        .alias("days_to_readmit"),
        "initial_diagnosis",
        "readmit_diagnosis",
    )


def _select_discharges(encounters: DataFrame, *kept: str) -> DataFrame:
    return encounters.filter(isnotnull("initial_discharge")).select(
        "patient_id",
        col("encounter_id").alias("initial_encounter_id"),
        "initial_discharge",
        clock.epoch_day("initial_discharge").alias("discharge_day"),
        col("diagnosis_code").alias("initial_diagnosis"),
        *kept,
    )


def _select_visits(encounters: DataFrame, *kept: str) -> DataFrame:
    return encounters.select(
        "patient_id",
        col("encounter_id").alias("readmit_encounter_id"),
        col("encounter_date").alias("readmit_date"),
        clock.epoch_day("encounter_date").alias("readmit_day"),
        col("diagnosis_code").alias("readmit_diagnosis"),
        *kept,
    )


def _range_join_by_period(
    encounters: DataFrame, demographics: DataFrame, days: int
) -> DataFrame:
    """Range join on window-length time bins, matching each discharge against visits in two bins."""
    discharge_day = col("discharge_day")
    readmit_day = col("readmit_day")
    period = floor(discharge_day / (days + 1))
    discharges = _select_discharges(encounters).withColumn(
        "period", explode(array(period, period + 1))
    )
    visits = _select_visits(encounters).withColumn(
        "period", floor(readmit_day / (days + 1))
    )
    return (
        discharges.join(demographics, "patient_id")
        .join(visits, ["patient_id", "period"])
        .filter(
            (col("readmit_date") > col("initial_discharge"))
            & (readmit_day <= discharge_day + days)
        )
        .drop("period")
    )


def _range_join_by_timeline(
    encounters: DataFrame, demographics: DataFrame, days: int
) -> DataFrame:
    """Range join on timeline position, matching each discharge to the blocks its window overlaps.

    ``demographics`` is broadcast, so it must hold only the hot patients, whose number is bounded.
    """
    window = readmission_window(col("initial_discharge"), days)
    timeline = materialize(visit_timeline(encounters, window))

    def to_block(position: Column) -> Column:
        return floor(position / BLOCK_SIZE)

    first_pos = col("window_start")
    last_pos = col("window_end") - 1
    readmitted = _select_discharges(
        count_visits_before(timeline, window).filter(first_pos <= last_pos), *window
    )
    discharges = materialize(readmitted.join(broadcast(demographics), "patient_id"))
    visits = _select_visits(get_visit_positions(timeline), "position")
    pairs = salted_join(
        discharges.withColumn(
            "block", explode(sequence(to_block(first_pos), to_block(last_pos)))
        ),
        visits.withColumn("block", to_block(col("position"))),
        ["patient_id", "block"],
        rows_per_task=BLOCK_SIZE,
    )
    return pairs.filter(col("position").between(first_pos, last_pos)).drop(
        "block", "position", *window
    )
