"""Streaming commands that process files as they arrive in a data directory.

``lag`` is the trigger interval, or "once" to process all available files and then stop.
"""

from pyspark.sql import SparkSession

from wardlake.plans.layers import Layers
from wardlake.sources import schemas
from wardlake.sources.readers import source_path
from wardlake.sources.schemas import ENTITIES, Entity
from wardlake.sources.tables import Table
from wardlake.streaming import clinical, cost, evolution, phi, staging, state, summary
from wardlake.streaming.sinks import ALERT_LAG, DEFAULT_LAG, Lag, StreamTable, finish


def _parse_lag(text: str) -> Lag:
    return None if text == "once" else text


def stream_staging(
    spark: SparkSession, data: str, out: str, lag: str = DEFAULT_LAG
) -> None:
    """Stream changes into the five staging tables."""
    layers = Layers(spark, data)
    finish(
        *(
            staging.stream_staging(
                layers.stream(entity), entity, f"{out}/{entity.name}", _parse_lag(lag)
            )
            for entity in ENTITIES
        )
    )


def stream_state(
    spark: SparkSession, data: str, entity: Entity, lag: str = DEFAULT_LAG
) -> None:
    """Maintain an entity's current-state table in the data directory for downstream queries."""
    layers = Layers(spark, data)
    finish(
        state.stream_current_state(
            layers.stream(entity), layers.state(entity), _parse_lag(lag)
        )
    )


def compact_state(spark: SparkSession, data: str, entity: Entity) -> None:
    """Compact an entity's current-state table into one part, optimized for patient lookups."""
    Layers(spark, data).state(entity).compact()


def stream_backfill(
    spark: SparkSession, data: str, entity: Entity, out: str, lag: str = DEFAULT_LAG
) -> None:
    """Backfill an entity's history in large batches, then stream new changes in micro-batches."""
    table = state.BackfilledTable(spark, out, entity)
    finish(
        state.backfill_then_stream(source_path(data, entity), table, _parse_lag(lag))
    )


def stream_evolving(
    spark: SparkSession, source: str, out: str, lag: str = DEFAULT_LAG
) -> None:
    """Append CDC files from a directory to a table, with schema evolution for new columns."""
    finish(
        evolution.stream_evolving_log(source, StreamTable(spark, out), _parse_lag(lag))
    )


def stream_summary(
    spark: SparkSession, data: str, out: str, lag: str = summary.SUMMARY_LAG
) -> None:
    """Incrementally update the per-patient summary."""
    changes = {
        entity: Layers(spark, data).stream(entity)
        for entity in summary.SUMMARY_ENTITIES
    }
    finish(
        summary.stream_patient_summary(
            changes, summary.SummaryTable(spark, out), _parse_lag(lag)
        )
    )


def stream_census(
    spark: SparkSession,
    data: str,
    out: str,
    lag: str = ALERT_LAG,
    watermark: str | None = None,
) -> None:
    """Maintain hourly counts of emergency department arrivals."""
    encounters = Layers(spark, data).stream(schemas.ENCOUNTERS)
    table = clinical.census_table(spark, out)
    finish(clinical.stream_ed_census(encounters, table, _parse_lag(lag), watermark))


def stream_lab_alerts(
    spark: SparkSession,
    data: str,
    out: str,
    lag: str = ALERT_LAG,
    watermark: str | None = None,
) -> None:
    """Emit an alert for each recent critical lab result."""
    layers = Layers(spark, data)
    table = StreamTable(spark, out)
    labs, patient_changes = map(layers.stream, (schemas.LAB_RESULTS, schemas.PATIENTS))
    finish(
        clinical.stream_critical_alerts(
            labs,
            lambda: layers.current(schemas.PATIENTS),
            table,
            _parse_lag(lag),
            watermark,
            patient_changes,
        )
    )


def stream_costs(
    spark: SparkSession, data: str, baseline: str, out: str, lag: str = ALERT_LAG
) -> None:
    """Score each warehouse's running daily credit usage against the stored baseline."""
    metering = Layers(spark, data).stream(schemas.METERING)
    baseline_df = Table(spark, baseline).read()
    finish(
        cost.stream_cost_anomalies(
            metering, baseline_df, cost.score_table(spark, out), _parse_lag(lag)
        )
    )


def stream_runaways(
    spark: SparkSession, data: str, out: str, lag: str = ALERT_LAG
) -> None:
    """Emit an alert for each query whose cost exceeds the daily budget."""
    history = Layers(spark, data).stream(schemas.QUERY_HISTORY)
    finish(
        cost.stream_runaway_queries(history, StreamTable(spark, out), _parse_lag(lag))
    )


def stream_scan(
    spark: SparkSession, data: str, out: str, lag: str = DEFAULT_LAG
) -> None:
    """Emit an alert when an SSN, email address or phone number appears in an unexpected column."""
    streams = {
        source: Layers(spark, data).stream(source) for source in phi.SCANNED_SOURCES
    }
    finish(phi.stream_phi_scan(streams, phi.ScanTables(spark, out), _parse_lag(lag)))


COMMANDS = (
    stream_staging,
    stream_state,
    compact_state,
    stream_backfill,
    stream_evolving,
    stream_summary,
    stream_census,
    stream_lab_alerts,
    stream_costs,
    stream_runaways,
    stream_scan,
)
