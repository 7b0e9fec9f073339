"""Exactly-once delivery of micro-batches to a table.

Every streaming job takes a ``lag``: the processing-time trigger interval, or None to process all
available data and then stop.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.operators import skew
from wardlake.operators.combine import union_all
from wardlake.sources.files import Location
from wardlake.sources.readers import pin_generation
from wardlake.sources.tables import KEYED_FLAG, Part, Table, cluster_by_keys

Lag = str | None

DEFAULT_LAG = "5 minutes"
ALERT_LAG = "1 minute"

# Number of small parts that triggers compaction.
FOLD_PARTS = 8

# Below this size, shuffling a whole part is cheaper than isolating the changed keys.
LARGE_PART_BYTES = 64 * 1024**2


def bind_inputs(path: str, *inputs: DataFrame) -> None:
    """Pin the checkpoint of the table at ``path`` to the generations of its source logs."""
    for stream in inputs:
        pin_generation(stream, f"{path}/_checkpoint")


def start(writer: DataStreamWriter, path: str, lag: Lag) -> StreamingQuery:
    """Start a query with its checkpoint inside the table directory, so both share a lifecycle."""
    trigger = {"availableNow": True} if lag is None else {"processingTime": lag}
    return (
        writer.option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


class StreamTable(Table):
    """A table that appends each micro-batch atomically and exactly once.

    Each batch is written as a separate part, so write cost is independent of table size.
    """

    def has(self, batch_id: int) -> bool:
        return batch_id + 1 < self._next_number()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it was already committed before a restart."""
        if not self.has(batch_id):
            self.commit_batch(self.stage_batch(df, batch_id))

    def stage_batch(self, df: DataFrame, batch_id: int) -> Part:
        """Write a batch without committing it, for jobs that must update another table first."""
        return self._write_part(
            self._as_stored(df, batch_id), batch_id + 1, batch_id + 1
        )

    def commit_batch(self, part: Part) -> None:
        self.commit(part)
        self._fold()

    def follow(
        self,
        stream: DataFrame,
        lag: Lag,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start writing each batch after applying ``transform``. Aggregations emit updated rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.has(batch_id):
                # A replayed batch must still be evaluated, or the query's state store falls behind.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.add(transform(batch_df), batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return start(writer, self.path, lag)

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches. The base implementation keeps all rows."""
        return df

    def compact(self) -> None:
        """Merge all parts into one."""
        self._merge_parts(self._live())

    def _as_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self.merge(df)

    def _fold(self) -> None:
        """Compact the newest parts, skipping leading parts larger than all newer ones combined.

        This limits write amplification: a row is rewritten only when its part's data has doubled.
        """
        parts = self._live()
        if len(parts) < FOLD_PARTS:
            return
        sizes = [Location(self.spark, self._folder(part)).size() for part in parts]
        while sizes and sizes[0] > sum(sizes[1:]):
            parts, sizes = parts[1:], sizes[1:]
        if len(parts) >= FOLD_PARTS:
            self._merge_parts(parts)

    def _merge_parts(self, parts: Sequence[Part]) -> None:
        if len(parts) > 1:
            merged_df = cluster_by_keys(
                self.merge(self._scan(parts)), self._cluster_keys()
            )
            self.commit(self._write_part(merged_df, parts[0].first, parts[-1].last))

    def _cluster_keys(self) -> Sequence[str]:
        """Return the columns used to range-partition compacted parts."""
        return ()


class KeyedTable(StreamTable):
    """A merge-on-read stream table with one row per key, as defined by a subclass's ``merge``.

    Readers apply ``merge`` across parts, so its result must not depend on how the rows are split
    into batches. Keys must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def commit(self, part: Part) -> None:
        keyed_marker = Location(self.spark, f"{self.path}/{KEYED_FLAG}")
        if not keyed_marker.exists():
            keyed_marker.create()
        super().commit(part)

    def unmerged(self) -> DataFrame:
        """Return all stored versions of every key, for readers that filter before merging."""
        return super().read()

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the merged rows for ``keys``. Lookups of a few keys skip most files."""
        return self.merge(skew.semi_join_keys(self.unmerged(), keys))

    def read(self, pending_df: DataFrame | None = None) -> DataFrame:
        """Return the stored rows, merged with any rows in ``pending_df`` not yet ingested.

        If the base part is large and few keys have changed since, only those keys are shuffled.
        """
        parts = self._live()
        base_df = self._scan(parts[:1])
        deltas = [self._scan(parts[1:])] if parts[1:] else []
        deltas += [] if pending_df is None else [pending_df]
        if not deltas:
            return base_df
        updates_df = union_all(deltas)
        is_large = (
            Location(self.spark, self._folder(parts[0])).size() > LARGE_PART_BYTES
        )
        if not (is_large and updates_df.count() <= skew.MAX_BROADCAST_KEYS):
            return self.merge(base_df.unionByName(updates_df))
        changed_keys = broadcast(updates_df.select(*self.keys))
        merged_df = self.merge(
            updates_df.unionByName(base_df.join(changed_keys, self.keys, "left_semi"))
        )
        return merged_df.unionByName(base_df.join(changed_keys, self.keys, "left_anti"))

    def _cluster_keys(self) -> Sequence[str]:
        return self.keys

    def _write_files(self, df: DataFrame, folder: str) -> None:
        """Write sorted Parquet with a key Bloom filter so that lookups can skip most of a file."""
        writer = df.sortWithinPartitions(*self._cluster_keys()).write
        writer.option(f"parquet.bloom.filter.enabled#{self.keys[-1]}", True)
        writer.option("parquet.bloom.filter.adaptive.enabled", True).parquet(folder)


class CountTable(KeyedTable):
    """A keyed table that sums its non-key columns across all batches."""

    def merge(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)


class UpsertTable(KeyedTable):
    """A keyed table that keeps the latest row per key. Keys must be unique within a batch."""

    def merge(self, df: DataFrame) -> DataFrame:
        return skew.first_per_group(df, self.keys, [desc("_batch")])

    def read(self) -> DataFrame:
        return super().read().drop("_batch")

    def _as_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("_batch", lit(batch_id).cast("long"))
