"""Commands for retention snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli.options import write_or_return, write_or_return_all
from wardlake.functions.clock import first_of_month
from wardlake.jobs.backups import backfill_snapshots, snapshot_table
from wardlake.operators import retention
from wardlake.plans.layers import Layers
from wardlake.sources.readers import read_table
from wardlake.sources.schemas import Entity
from wardlake.sources.snapshots import RETENTION_YEARS, SnapshotStore


def snapshot(
    spark: SparkSession,
    source: str,
    backups: str,
    user: str,
    as_of: datetime,
    years: int = RETENTION_YEARS,
) -> None:
    """Take a write-once snapshot of a table. Each table needs its own backup directory."""
    snapshot_table(read_table(spark, source), backups, as_of, user, years)


def snapshot_months(
    spark: SparkSession,
    data: str,
    entity: Entity,
    backups: str,
    user: str,
    as_of: datetime,
    months: int = 1,
) -> None:
    """Backfill start-of-month snapshots of an entity for the last ``months`` months."""
    snapshot_times = [first_of_month(as_of, offset) for offset in range(months)]
    change_log = Layers(spark, data).raw(entity)
    backfill_snapshots(
        change_log, entity.key, SnapshotStore(spark, backups), snapshot_times, user
    )


def verify(
    spark: SparkSession,
    source: str,
    backups: str,
    key: str,
    as_of: datetime,
    out: str | None = None,
) -> DataFrame | None:
    """List the records of a table that differ from its latest snapshot."""
    snapshot_df = SnapshotStore(spark, backups).latest(as_of)
    return write_or_return(
        retention.verify_snapshot(snapshot_df, read_table(spark, source), key), out
    )


def restore(spark: SparkSession, backups: str, out: str, as_of: datetime) -> None:
    """Restore the latest snapshot at or before ``as_of``. Fail without writing if none exists."""
    store = SnapshotStore(spark, backups)
    if store.entries()[0].backup_timestamp > as_of:
        raise FileNotFoundError(f"{backups} holds no snapshot from {as_of} or earlier")
    write_or_return(store.restore_as_of(as_of), out)


def check_backups(
    spark: SparkSession, backups: str, as_of: datetime, out: str | None = None
) -> Sequence[DataFrame]:
    """Report each snapshot's retention status and file integrity."""
    store = SnapshotStore(spark, backups)
    status = retention.retention_report(store.manifest(), as_of)
    return write_or_return_all(
        {"retention": status, "integrity": retention.snapshot_integrity(store)}, out
    )


COMMANDS = (snapshot, snapshot_months, verify, restore, check_backups)
