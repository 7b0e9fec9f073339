"""Current-state tables that hold the latest version of each record.

A DELETE is retained as a tombstone, hidden from readers, so that a late-arriving older change
cannot restore the deleted record.
"""

from collections.abc import Sequence
from enum import Enum
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.cdc import CHANGE_ORDER, is_live, get_latest_changes
from wardlake.operators.facts import FACTS
from wardlake.sources.readers import BULK_FILES, escape_glob_path, read_stream
from wardlake.sources.schemas import CDC_COLUMNS, Entity
from wardlake.streaming.sinks import (
    DEFAULT_LAG,
    KeyedTable,
    Lag,
    StreamTable,
    bind_inputs,
)


class StateTable(KeyedTable):
    """The current-state table for one entity."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        super().__init__(spark, path, [entity.key])
        self.entity = entity

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_changes(df, self.keys)

    def read(self, pending_df: DataFrame | None = None) -> DataFrame:
        return super().read(pending_df).filter(is_live())

    def _cluster_keys(self) -> Sequence[str]:
        return FACTS[self.entity].cluster_keys or tuple(
            dict.fromkeys(["patient_id", *self.keys])
        )


class SharedState(StateTable):
    """A state table that queries combine with unconsumed log files instead of scanning the log.

    A batch's source files are recorded after its rows are committed. If a crash leaves a file
    unrecorded, readers merge it again, which is safe because the merge is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        super().__init__(spark, path, entity)
        self._consumed = StreamTable(spark, f"{path}/consumed_files")

    def follow(self, stream: DataFrame, lag: Lag) -> StreamingQuery:
        return super().follow(
            stream.withColumn("_file", col("_metadata.file_path")), lag
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        super().add(df.drop("_file"), batch_id)
        self._consumed.add(df.select("_file").distinct(), batch_id)

    def unconsumed(self, change_log: DataFrame) -> DataFrame | None:
        """Return the changes in ``change_log`` files not yet ingested, or None if there are none."""
        consumed_rows = (
            self._consumed.read().collect() if self._consumed.exists() else []
        )
        consumed_paths = {_uri_to_path(uri) for (uri,) in consumed_rows}
        pending_uris = [
            uri
            for uri in change_log.inputFiles()
            if _uri_to_path(uri) not in consumed_paths
        ]
        if not pending_uris:
            return None
        paths = [escape_glob_path(unquote(uri)) for uri in pending_uris]
        changes = self.spark.read.schema(self.entity.ddl).parquet(*paths)
        return None if changes.isEmpty() else changes


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def stream_current_state(
    changes: DataFrame, table: StateTable, lag: Lag = DEFAULT_LAG
) -> StreamingQuery:
    """Merge a stream of inserts, updates and deletes into ``table``."""
    bind_inputs(table.path, changes)
    return table.follow(changes, lag)


class Phase(Enum):
    """A phase of ``backfill_then_stream``. The value is the name of its change count column."""

    BACKFILL = "backfill_rows"
    STEADY = "stream_rows"


FILES_PER_BATCH = {Phase.BACKFILL: BULK_FILES, Phase.STEADY: 16}


class BackfilledTable(StateTable):
    """A state table that also counts the changes ingested per record in each phase."""

    def merge(self, df: DataFrame) -> DataFrame:
        latest_record = max_by(struct(*self.entity.columns), struct(*CHANGE_ORDER))
        count_columns = [phase.value for phase in Phase]
        return (
            df.groupBy(self.entity.key)
            .agg(
                latest_record.alias("latest"),
                *(F.sum(name).alias(name) for name in count_columns),
            )
            .select("latest.*", *count_columns)
        )

    def read(self) -> DataFrame:
        return super().read().drop(*CDC_COLUMNS)


def run_phase(
    landing_path: str,
    table: BackfilledTable,
    phase: Phase,
    lag: Lag = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest the files at ``landing_path`` not yet processed by either phase.

    The phases share one checkpoint, which prevents gaps and duplicates between them. They can run
    on different clusters: a large one for the backfill and a small one for steady-state streaming.
    """
    changes = read_stream(
        table.spark,
        landing_path,
        table.entity,
        files_per_batch or FILES_PER_BATCH[phase],
    )
    bind_inputs(table.path, changes)
    phase_counts = {p.value: lit(int(p is phase)).cast("long") for p in Phase}
    return table.follow(changes.withColumns(phase_counts), lag)


def backfill_then_stream(
    landing_path: str, table: BackfilledTable, lag: Lag = DEFAULT_LAG
) -> StreamingQuery:
    """Backfill existing files in large batches, then stream new files in small ones."""
    run_phase(landing_path, table, Phase.BACKFILL).awaitTermination()
    return run_phase(landing_path, table, Phase.STEADY, lag)
