"""Chronological visit timelines per patient.

A running count maps any time interval to a range of visit positions, so the visits in an interval
can be counted or looked up without a quadratic self-join.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardlake.operators.skew import ordered_prefix_scan

_ARRIVAL = "arrival"


def visit_timeline(
    encounters: DataFrame, event_times: Mapping[str, Column]
) -> DataFrame:
    """Build a per-patient event timeline with a running visit count.

    Each encounter is unpivoted into its start time and ``event_times``; null times are dropped.
    """
    all_event_times = {_ARRIVAL: col("encounter_date"), **event_times}
    event_columns = [
        timestamp.alias(name) for name, timestamp in all_event_times.items()
    ]
    events = (
        encounters.unpivot(encounters.columns, event_columns, "event", "moment")
        .dropna(subset=["patient_id", "moment"])
        .withColumn("step", (col("event") == _ARRIVAL).cast("int"))
    )
    sort_keys = ["moment", "step", "encounter_id"]
    timeline = ordered_prefix_scan(
        events, ["patient_id"], sort_keys, running={"visits": col("step")}
    )
    return timeline.drop("moment", "step")


def get_visit_positions(timeline: DataFrame) -> DataFrame:
    """Return dated encounters with their zero-based ``position`` in the patient's visit order."""
    arrivals = timeline.filter(col("event") == _ARRIVAL)
    return arrivals.withColumn("position", col("visits") - 1).drop("event", "visits")


def count_visits_before(timeline: DataFrame, event_names: Iterable[str]) -> DataFrame:
    """Count the patient's visits strictly before each named event, per encounter.

    Encounters with only an arrival event are omitted.
    """
    event = col("event")
    visit_count = col("visits")
    return (
        timeline.filter(event != _ARRIVAL)
        .groupBy(*timeline.drop("event", "visits").columns)
        .agg(
            *(
                F.max(when(event == name, visit_count)).alias(name)
                for name in event_names
            )
        )
    )
