"""Queries that run each streaming job over all available input and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.jobs.cost import refresh_baseline
from wardlake.operators.combine import union_with_label
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import materialize, new_work_dir
from wardlake.sources import schemas
from wardlake.sources.schemas import (
    ENCOUNTERS,
    LAB_RESULTS,
    METERING,
    PATIENTS,
    QUERY_HISTORY,
)
from wardlake.streaming import clinical, cost, phi, staging
from wardlake.streaming.sinks import StreamTable, finish

# One derived column to report for each staging table.
_STAGED_VALUES = {
    PATIENTS: "last_name",
    ENCOUNTERS: "length_of_stay_days",
    schemas.PRESCRIPTIONS: "medication_name",
    LAB_RESULTS: "is_abnormal",
    schemas.VITAL_SIGNS: "temp_status",
}


def stream_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the five staging tables and return their rows with one derived value each."""
    layers = Layers(spark, data_dir)
    work_dir = new_work_dir(spark, "staging")
    paths = {entity: f"{work_dir}/{entity.name}" for entity in _STAGED_VALUES}
    finish(
        *(
            staging.stream_staging(
                layers.stream(entity), entity, path, lag=None, as_of=as_of
            )
            for entity, path in paths.items()
        )
    )
    return union_with_label(
        {
            entity.name: spark.read.parquet(paths[entity]).select(
                col(entity.key).alias("record_id"),
                "patient_id",
                col(column).cast("string").alias("staged_value"),
                *schemas.CDC_COLUMNS,
            )
            for entity, column in _STAGED_VALUES.items()
        }
    )


def stream_ed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emergency department arrivals and distinct patients per hour."""
    table = clinical.census_table(spark, new_work_dir(spark, "census"))
    finish(
        clinical.stream_ed_census(
            Layers(spark, data_dir).stream(ENCOUNTERS), table, lag=None
        )
    )
    return table.read()


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with patient contact details per critical lab result fresh at capture time."""
    layers = Layers(spark, data_dir)
    table = StreamTable(spark, new_work_dir(spark, "lab-alerts"))
    patients = layers.current(PATIENTS)
    contacts = materialize(
        patients.select("patient_id", "first_name", "last_name", "phone")
    )
    labs = layers.stream(LAB_RESULTS)
    finish(clinical.stream_critical_alerts(labs, lambda: contacts, table, lag=None))
    return table.read()


def stream_cost_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each warehouse's daily credit usage against the baseline at ``as_of``."""
    layers = Layers(spark, data_dir)
    work_dir = new_work_dir(spark, "cost")
    baseline = refresh_baseline(layers.raw(METERING), f"{work_dir}/baseline", as_of)
    table = cost.score_table(spark, f"{work_dir}/scores")
    finish(
        cost.stream_cost_anomalies(layers.stream(METERING), baseline, table, lag=None)
    )
    return table.read()


def stream_runaway_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each query whose cost exceeds the daily budget."""
    history = Layers(spark, data_dir).stream(QUERY_HISTORY)
    table = StreamTable(spark, new_work_dir(spark, "query-alerts"))
    finish(cost.stream_runaway_queries(history, table, lag=None))
    return table.read()


def stream_phi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily SSN, email and phone findings in the patient, encounter and query streams."""
    layers = Layers(spark, data_dir)
    tables = phi.ScanTables(spark, new_work_dir(spark, "scan"))
    streams = {source: layers.stream(source) for source in phi.SCANNED_SOURCES}
    finish(phi.stream_phi_scan(streams, tables, lag=None))
    return tables.findings.read().select(
        "table_name", "column_name", "kind", "event_date", "row_count", "unexpected"
    )
