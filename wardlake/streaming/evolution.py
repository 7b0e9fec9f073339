"""Streaming ingestion with additive schema evolution."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.sources.readers import escape_glob_path
from wardlake.sources.schemas import CDC_COLUMNS, evolve_schema, require_columns
from wardlake.streaming.sinks import DEFAULT_LAG, Lag, StreamTable, start


def stream_evolving_log(
    landing_path: str,
    table: StreamTable,
    lag: Lag = DEFAULT_LAG,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Append the CDC files at ``landing_path`` to ``table``, adding any new columns to its schema.

    A file stream's schema is fixed at startup, so it would silently drop new columns. This query
    streams only the file paths and reads each batch with the files' merged schema. New columns are
    null in older rows. A type change fails the query before the batch is written.
    """
    spark = table.spark
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_path)
        .select("path")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob_path(row.path) for row in batch_df.collect()]
        if not paths:
            return
        changes = spark.read.option("mergeSchema", True).parquet(*paths)
        require_columns(changes, CDC_COLUMNS, landing_path)
        existing_dtypes = dict(table.read().dtypes) if table.exists() else {}
        table.add(evolve_schema(existing_dtypes, changes, landing_path), batch_id)

    return start(file_stream.writeStream.foreachBatch(process_batch), table.path, lag)
