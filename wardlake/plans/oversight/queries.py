"""Data quality, pipeline monitoring and access audit queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.jobs.refresh import monitor_capture
from wardlake.operators import audit, monitoring, quality, tags
from wardlake.operators.access import SCIENTIST
from wardlake.operators.combine import union_with_label
from wardlake.operators.facts import FACTS
from wardlake.operators.monitoring import HighWaterMark
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources import schemas
from wardlake.sources.schemas import (
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    POLICY_LOG,
    QUERY_HISTORY,
)
from wardlake.sources.tables import Table

# Default high-water mark per change log, used when no refresh run supplies them to the monitor.
HIGH_WATER_MARKS = {
    PATIENTS.name: HighWaterMark(datetime(2024, 1, 10)),
    ENCOUNTERS.name: HighWaterMark(datetime(2024, 1, 30, 12)),
    schemas.PRESCRIPTIONS.name: HighWaterMark(datetime(2024, 1, 16, 23, 59)),
    schemas.LAB_RESULTS.name: HighWaterMark(datetime(2024, 1, 30)),
    schemas.VITAL_SIGNS.name: HighWaterMark(datetime(2024, 1, 30, 23, 59)),
}

# Tags on the clinical database, and the schemas that researchers are denied access to.
_DATABASE_SCOPE = (audit.CLINICAL_DATABASE,)
_PHI_SCHEMAS = [(*_DATABASE_SCOPE, "RAW_DATA"), (*_DATABASE_SCOPE, "STAGING")]
CLASSIFICATION_TAGS = {
    **dict.fromkeys([_DATABASE_SCOPE, *_PHI_SCHEMAS], "PHI"),
    (*_DATABASE_SCOPE, "ANALYTICS"): "CONFIDENTIAL",
}
COMPLIANCE_TAGS = dict.fromkeys(CLASSIFICATION_TAGS, "HIPAA")
DENIED_SCHEMAS = {SCIENTIST: _PHI_SCHEMAS}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of each fact table after a load."""
    layers = Layers(spark, data_dir)
    return quality.table_row_counts(
        {FACTS[e].name: layers.current(e) for e in ENTITIES}
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient, encounter and lab counts, and the ratios between them."""
    return quality.dataset_profile(
        *map(Layers(spark, data_dir).current, schemas.CURATED_ENTITIES)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted rows that violate each declared key, not-null or length constraint."""
    layers = Layers(spark, data_dir)
    is_insert = col("_cdc_operation") == "INSERT"
    return union_with_label(
        {
            entity.name: quality.constraint_violations(
                layers.raw(entity).filter(is_insert), rules
            )
            for entity, rules in quality.DECLARED_CONSTRAINTS.items()
        }
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current records excluded from summaries by an invalid reference, per foreign key."""
    layers = Layers(spark, data_dir)
    tables = {entity.name: layers.current(entity) for entity in ENTITIES}
    return quality.broken_references(
        tables.pop(PATIENTS.name), tables.pop(ENCOUNTERS.name), tables
    )


def cdc_monitor_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the freshness report and return each change log's backlog."""
    layers = Layers(spark, data_dir)
    status = monitor_capture(
        layers.raw_tables(*ENTITIES),
        HIGH_WATER_MARKS,
        layers.raw(schemas.REFRESH_LOG),
        as_of,
    )
    Table(spark, new_work_dir(spark, "freshness")).replace(status.freshness)
    return status.backlog


def cdc_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CDC capture lag per change log and month against the five-minute target."""
    return monitoring.cdc_capture_lag(Layers(spark, data_dir).raw_tables(*ENTITIES))


def table_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each maintained table's last refresh time and whether it is stale."""
    return monitoring.table_freshness(
        Layers(spark, data_dir).raw(schemas.REFRESH_LOG), as_of
    )


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard query latency against the target of 95% under 100 ms."""
    return monitoring.latency_report(Layers(spark, data_dir).raw(QUERY_HISTORY))


def data_access_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every query run against the clinical database in the last 90 days."""
    return audit.data_access_audit(Layers(spark, data_dir).raw(QUERY_HISTORY), as_of)


def policy_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return masking and row access policy events from the last 30 days."""
    return audit.policy_events(Layers(spark, data_dir).raw(POLICY_LOG), as_of)


def protected_access_by_user(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return access and row counts per user and protected table for the last 30 days."""
    layers = Layers(spark, data_dir)
    return audit.protected_access_by_user(
        layers.raw(POLICY_LOG), layers.raw(QUERY_HISTORY), as_of
    )


def tagged_access_review(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report user access per tag over the last 90 days, flagging researchers in denied schemas."""
    history = Layers(spark, data_dir).raw(QUERY_HISTORY)
    return tags.tagged_access_review(
        history, CLASSIFICATION_TAGS, COMPLIANCE_TAGS, DENIED_SCHEMAS, as_of
    )


def compliance_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the five-item compliance checklist. Patient email and phone are served untagged."""
    layers = Layers(spark, data_dir)
    untagged = layers.current(PATIENTS).select("email", "phone")
    return audit.compliance_report(
        layers.raw(POLICY_LOG), layers.raw(QUERY_HISTORY), untagged, as_of
    )
