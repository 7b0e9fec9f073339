"""Retention snapshots of a table's current or historical state."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardlake.operators.cdc import get_states_as_of
from wardlake.sources.snapshots import DIGEST_COLUMN, RETENTION_YEARS, SnapshotStore


def snapshot_table(
    df: DataFrame,
    root: str,
    as_of: datetime,
    user: str,
    retention_years: int = RETENTION_YEARS,
) -> DataFrame:
    """Save a write-once snapshot of ``df`` under ``root``, and return the stored rows."""
    store = SnapshotStore(df.sparkSession, root)
    store.take(df, as_of, user, retention_years)
    return store.latest(as_of).drop(DIGEST_COLUMN)


def backfill_snapshots(
    change_log: DataFrame,
    key: str,
    store: SnapshotStore,
    timestamps: Sequence[datetime],
    user: str,
) -> None:
    """Backfill missing snapshots from the change log's state at each of ``timestamps``."""
    store.take_many(
        get_states_as_of(change_log, key, timestamps, "backup_timestamp"),
        timestamps,
        user,
    )
