"""Commands for publishing patient data and auditing access to it."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli.options import write_or_return, read_key
from wardlake.jobs import learning, publish
from wardlake.jobs.audit_log import (
    AuditTrail,
    append_audit_events,
    query_history_to_events,
)
from wardlake.models.note_tagger import NoteTagger
from wardlake.operators.access import ENGINEER, Principal
from wardlake.plans.layers import Layers
from wardlake.sources import schemas
from wardlake.sources.readers import read_table
from wardlake.sources.schemas import PATIENTS, QUERY_HISTORY


def serve_patients(
    spark: SparkSession,
    data: str,
    audit_log: str,
    user: str,
    role: str,
    as_of: datetime,
    out: str | None = None,
) -> DataFrame | None:
    """Read the patient records a user is authorized to access, with role-based masking."""
    layers = Layers(spark, data)
    audit = AuditTrail(spark, audit_log, Principal(user, role), as_of)
    patients = layers.staged(PATIENTS, as_of)
    grants = layers.raw(schemas.STATE_GRANTS)
    return write_or_return(publish.read_secured_patients(patients, grants, audit), out)


def publish_research(
    spark: SparkSession,
    data: str,
    key_file: str,
    out: str,
    audit_log: str,
    user: str,
    as_of: datetime,
    role: str = ENGINEER,
    strict: bool = False,
) -> None:
    """Publish the de-identified tables and the research cohort."""
    curated = map(Layers(spark, data).curated, schemas.CURATED_ENTITIES)
    audit = AuditTrail(spark, audit_log, Principal(user, role), as_of)
    publish.publish_research_extract(*curated, read_key(key_file), out, audit, strict)


def redact(spark: SparkSession, source: str, text_column: str, out: str) -> None:
    """Copy a table, adding a version of its text column with identifiers redacted by regex."""
    publish.redact_table(read_table(spark, source), text_column, out)


def redact_safe_harbor(
    spark: SparkSession,
    source: str,
    id_column: str,
    text_column: str,
    model: str,
    out: str,
) -> None:
    """Redact all Safe Harbor identifiers in a text column using a model from train-safe-harbor."""
    text_tables = {
        Path(source).stem: read_table(spark, source).select(id_column, text_column)
    }
    write_or_return(
        learning.redact_free_text(text_tables, NoteTagger.load(spark, model)), out
    )


def log_access(
    spark: SparkSession,
    data: str,
    audit_log: str,
    user: str,
    as_of: datetime,
    role: str = ENGINEER,
) -> None:
    """Append new statements from the query history to the audit log."""
    events = query_history_to_events(Layers(spark, data).raw(QUERY_HISTORY))
    append_audit_events(events, audit_log, Principal(user, role), as_of)


COMMANDS = (serve_patients, publish_research, redact, redact_safe_harbor, log_access)
