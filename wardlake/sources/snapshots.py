"""Write-once retention snapshots of one table.

A snapshot is a directory of Snappy-compressed Parquet plus a manifest entry. The entry is written
last and never overwritten, so an interrupted write leaves no visible snapshot. Each record has a
digest, and the entry stores a checksum of the digests. This makes snapshots tamper-evident;
preventing tampering requires an object lock on the storage.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lit,
    substring_index,
    to_date,
    xxhash64,
)

from wardlake.functions.clock import timestamp_lit, shift_months
from wardlake.functions.numbers import first_match
from wardlake.functions.text import row_digest
from wardlake.session import create_literal_df
from wardlake.sources.files import Location
from wardlake.sources.schemas import to_ddl

RETENTION_YEARS = 7

STAMP_COLUMNS = ("backup_id", "backup_timestamp", "backup_user", "retention_until")
DIGEST_COLUMN = "record_digest"

_MANIFEST_SCHEMA = (
    "backup_timestamp timestamp_ntz, backup_user string, retention_until date, "
    "row_count bigint, checksum string, folder string, schema string"
)


def record_columns(snapshot: DataFrame) -> list[str]:
    """Return the source table's columns, excluding the backup metadata and digest."""
    return [
        name for name in snapshot.columns if name not in (*STAMP_COLUMNS, DIGEST_COLUMN)
    ]


def checksum() -> Column:
    """Aggregate the record digests into an order-independent checksum."""
    return F.sum(xxhash64(DIGEST_COLUMN).cast("decimal(38,0)")).cast("string")


def snapshot_folder_column() -> Column:
    """Derive the manifest's ``folder`` value from a row's file path."""
    relative_path = substring_index("_metadata.file_path", "/", -4)
    return substring_index(relative_path, "/", 3).alias("folder")


class SnapshotStore:
    """Reads and writes the snapshots of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def take(
        self, df: DataFrame, as_of: datetime, user: str, years: int = RETENTION_YEARS
    ) -> None:
        """Snapshot ``df``. Raises ``FileExistsError`` if a snapshot exists for ``as_of``."""
        self.take_many(
            df.withColumn("backup_timestamp", timestamp_lit(as_of)),
            [as_of],
            user,
            years,
        )

    def take_many(
        self,
        df: DataFrame,
        timestamps: Sequence[datetime],
        user: str,
        years: int = RETENTION_YEARS,
    ) -> None:
        """Write a snapshot per timestamp in one pass, partitioning rows by ``backup_timestamp``."""
        entry_files = {ts: self._entry_file(ts) for ts in timestamps}
        for ts, entry_file in entry_files.items():
            if entry_file.exists():
                raise FileExistsError(f"{self.root} already has a snapshot of {ts}")

        backup_df = _add_backup_metadata(df, user, years)
        attempt_dir = f"data/{uuid.uuid4().hex}"
        backup_ts = col("backup_timestamp")
        partition = first_match(
            [
                (backup_ts == timestamp_lit(ts), _format_snapshot_name(ts))
                for ts in timestamps
            ]
        )
        writer = backup_df.withColumn("backup_folder", partition).write.partitionBy(
            "backup_folder"
        )
        writer.parquet(f"{self.root}/{attempt_dir}", compression="snappy")

        written_df = self.spark.read.schema(backup_df.schema).parquet(
            f"{self.root}/{attempt_dir}"
        )
        stats = (
            written_df.groupBy("backup_timestamp").agg(count("*"), checksum()).collect()
        )
        stats_by_ts = {ts: (row_count, digest) for ts, row_count, digest in stats}
        for ts, entry_file in entry_files.items():
            row_count, digest = stats_by_ts.get(ts, (0, None))
            manifest_entry = {
                "backup_timestamp": ts.isoformat(),
                "backup_user": user,
                "retention_until": shift_months(ts.date(), 12 * years).isoformat(),
                "row_count": row_count,
                "checksum": digest,
                "folder": (
                    f"{attempt_dir}/backup_folder={_format_snapshot_name(ts)}"
                    if row_count
                    else None
                ),
                "schema": to_ddl(dict(backup_df.dtypes)),
            }
            entry_file.create(json.dumps(manifest_entry))

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per committed snapshot."""
        path = f"{self.root}/manifest"
        if not Location(self.spark, path).exists():
            return create_literal_df(self.spark, [], _MANIFEST_SCHEMA)
        return (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .option("mode", "FAILFAST")
            .json(path)
        )

    def entries(self) -> list[Row]:
        """Return manifest entries, oldest first. Raises ``FileNotFoundError`` if there are none."""
        entries = sorted(
            self.manifest().collect(), key=lambda entry: entry.backup_timestamp
        )
        if not entries:
            raise FileNotFoundError(f"{self.root} holds no snapshot")
        return entries

    def read(self, entry: Row) -> DataFrame:
        """Read the snapshot for a manifest entry, including record digests."""
        if entry.folder is None:
            return create_literal_df(self.spark, [], entry.schema)
        return self.spark.read.schema(entry.schema).parquet(
            f"{self.root}/{entry.folder}"
        )

    def scans(self) -> list[DataFrame]:
        """Read all snapshots, returning one DataFrame per schema version."""
        paths_by_ddl = defaultdict(list)
        for entry in self.entries():
            path = f"{self.root}/{entry.folder}"
            path_exists = (
                entry.folder is not None and Location(self.spark, path).exists()
            )
            paths_by_ddl[entry.schema] += [path] if path_exists else []
        return [
            self.spark.read.schema(ddl).parquet(*paths)
            for ddl, paths in paths_by_ddl.items()
        ]

    def latest(self, as_of: datetime) -> DataFrame:
        """Read the latest snapshot at or before ``as_of``, with digests; empty if none is found."""
        entries = self.entries()
        eligible = [entry for entry in entries if entry.backup_timestamp <= as_of]
        return self.read(eligible[-1]) if eligible else self.read(entries[0]).limit(0)

    def restore_as_of(self, as_of: datetime) -> DataFrame:
        """Return the table's rows from the latest snapshot at or before ``as_of``."""
        return self.latest(as_of).drop("backup_id", DIGEST_COLUMN)

    def _entry_file(self, timestamp: datetime) -> Location:
        return Location(
            self.spark, f"{self.root}/manifest/{_format_snapshot_name(timestamp)}.json"
        )


def _add_backup_metadata(df: DataFrame, user: str, years: int) -> DataFrame:
    data_columns = record_columns(df)
    return df.select(
        F.uuid().alias("backup_id"),
        "backup_timestamp",
        lit(user).alias("backup_user"),
        add_months(to_date("backup_timestamp"), 12 * years).alias("retention_until"),
        *data_columns,
        row_digest(data_columns).alias(DIGEST_COLUMN),
    )


def _format_snapshot_name(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H%M%S.%f")
