"""Read-only integrity checks and reports for retention snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_date, when

from wardlake.functions.clock import shift_months
from wardlake.functions.numbers import first_match, total
from wardlake.functions.text import row_digest
from wardlake.operators.combine import union_all
from wardlake.sources.snapshots import (
    DIGEST_COLUMN,
    SnapshotStore,
    checksum,
    snapshot_folder_column,
    record_columns,
)

ARCHIVE_AFTER_YEARS = 2


def verify_snapshot(snapshot: DataFrame, current_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that are altered, missing or added in ``current_df`` since ``snapshot``.

    Only keys and digests are shuffled, and only those two columns of the snapshot are read.
    """
    snapshot_digest = col("digest_then")
    current_digest = col("digest_now")
    snapshot_digests_df = snapshot.select(key, col(DIGEST_COLUMN).alias("digest_then"))
    current_digests_df = current_df.select(
        key, row_digest(record_columns(snapshot)).alias("digest_now")
    )
    finding = first_match(
        [(current_digest.isNull(), "MISSING"), (snapshot_digest.isNull(), "ADDED")],
        "ALTERED",
    )
    return (
        snapshot_digests_df.join(current_digests_df, key, "full")
        .filter(~snapshot_digest.eqNullSafe(current_digest))
        .select(key, finding.alias("finding"))
    )


def snapshot_integrity(store: SnapshotStore) -> DataFrame:
    """Check that each stored snapshot contains exactly the records its manifest entry describes.

    A row counts as altered if it doesn't match its digest or its backup metadata differs from the
    manifest entry.
    """
    backup_metadata = struct("backup_timestamp", "backup_user", "retention_until")

    def verify_digests(df: DataFrame) -> DataFrame:
        digest_matches = row_digest(record_columns(df)).eqNullSafe(col(DIGEST_COLUMN))
        return df.select(
            snapshot_folder_column(),
            backup_metadata.alias("stamps"),
            digest_matches.alias("sound"),
            DIGEST_COLUMN,
        )

    manifest = store.manifest()
    is_unaltered = col("sound") & col("stamps").eqNullSafe(backup_metadata)
    partial_totals = (
        union_all(map(verify_digests, store.scans()))
        .groupBy("folder", "stamps", "sound")
        .agg(count("*").alias("rows"), checksum().cast("decimal(38,0)").alias("share"))
    )
    snapshot_totals = (
        manifest.join(partial_totals, "folder", "left")
        .groupBy("backup_timestamp", "row_count", "checksum")
        .agg(
            total("rows").alias("rows_found"),
            total(when(~is_unaltered, col("rows"))).alias("altered_rows"),
            F.sum("share").cast("string").alias("checksum_found"),
        )
    )
    is_intact = expr(
        "rows_found = row_count AND altered_rows = 0 AND checksum_found <=> checksum"
    )
    return snapshot_totals.withColumn("intact", is_intact).drop(
        "checksum", "checksum_found"
    )


def retention_report(
    manifest: DataFrame, as_of: datetime, archive_after_years: int = ARCHIVE_AFTER_YEARS
) -> DataFrame:
    """Report each snapshot's locked and expired row counts, and whether it can be archived."""
    row_count = col("row_count")
    is_expired = col("retention_until") < lit(as_of.date())
    archive_cutoff = shift_months(as_of.date(), -12 * archive_after_years)
    return manifest.select(
        "backup_timestamp",
        "retention_until",
        row_count,
        when(is_expired, 0).otherwise(row_count).alias("locked_rows"),
        when(is_expired, row_count).otherwise(0).alias("expired_rows"),
        (to_date("backup_timestamp") <= lit(archive_cutoff)).alias("archivable"),
    )
