"""Ingestion of raw CDC tables: an initial full load, then incremental loads of landed changes.

``target`` is a data folder, so every report and job can read the loaded tables directly.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.functions.text import row_digest
from wardlake.operators.cdc import (
    to_insert_log,
    count_change_outcomes,
    rejection_reason,
)
from wardlake.session import run_concurrently
from wardlake.sources.readers import read_change_log, source_path
from wardlake.sources.schemas import Entity, require_columns
from wardlake.sources.tables import ChangeLog, Part, Table


def get_quarantine_table(spark: SparkSession, target: str, entity: Entity) -> Table:
    """Return the table of ``entity``'s rejected changes, each with its ``reason``."""
    return Table(spark, f"{target}/quarantine/{entity.name}")


def ingest_change_log(
    spark: SparkSession, entity: Entity, source: str, target: str
) -> DataFrame:
    """Ingest changes from ``source``, quarantine invalid rows, and return counts by outcome.

    The load is idempotent: only new changes are appended, so reruns and redeliveries add nothing.
    """
    changes = read_change_log(spark, source, entity)
    reason = rejection_reason(entity)
    ChangeLog(spark, source_path(target, entity)).append_new(
        changes.filter(reason.isNull()),
        ["_cdc_seq"],
        among=col("_cdc_seq") >= changes.agg(F.min("_cdc_seq")).scalar(),
    )

    # Rejected rows may have no sequence number, so deduplicate them on a content hash.
    rejected = changes.filter(reason.isNotNull()).withColumns(
        {"reason": reason, "row_digest": row_digest(changes.columns)}
    )
    get_quarantine_table(spark, target, entity).append_new(rejected, ["row_digest"])
    return count_change_outcomes(changes, entity)


def load_as_changes(
    spark: SparkSession,
    extracts: Mapping[Entity, DataFrame],
    target: str,
    as_of: datetime,
) -> dict[Entity, DataFrame]:
    """Overwrite each entity's change log with its full extract as INSERTs, and return the logs.

    All logs are staged before any is committed, so a staging failure leaves existing logs intact.
    """
    for entity, extract in extracts.items():
        require_columns(extract, entity.record_columns, entity.name)
    logs = {
        entity: ChangeLog(spark, source_path(target, entity)) for entity in extracts
    }

    def stage_extract(entity: Entity) -> Part:
        records = extracts[entity].select(*entity.record_columns)
        return logs[entity].stage(to_insert_log(records, as_of))

    for log, part in zip(logs.values(), run_concurrently(spark, stage_extract, logs)):
        log.commit(part)
    return {entity: log.read() for entity, log in logs.items()}
