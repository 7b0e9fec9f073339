"""Streaming ingestion from change logs into staging tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.staging import STAGING_TRANSFORMS
from wardlake.sources.schemas import Entity
from wardlake.streaming.sinks import DEFAULT_LAG, Lag, bind_inputs, start


def stream_staging(
    changes: DataFrame,
    entity: Entity,
    path: str,
    lag: Lag = DEFAULT_LAG,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Clean and append all changes, including late ones, to the Parquet table at ``path``.

    Spark's file sink guarantees exactly-once appends. ``as_of`` sets the recorded processing time.
    """
    bind_inputs(path, changes)
    staged_df = STAGING_TRANSFORMS[entity](changes, as_of)
    return start(
        staged_df.writeStream.format("parquet").option("path", path), path, lag
    )
