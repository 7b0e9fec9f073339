"""Streaming scan for protected health information (PHI) in unexpected columns."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, localtimestamp, to_date
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.combine import union_with_label
from wardlake.operators.scanning import find_phi_matches
from wardlake.session import materialize
from wardlake.sources.schemas import ENCOUNTERS, PATIENTS, QUERY_HISTORY, Entity, Source
from wardlake.streaming.sinks import (
    DEFAULT_LAG,
    CountTable,
    Lag,
    StreamTable,
    bind_inputs,
    start,
)

SCANNED_SOURCES = (PATIENTS, ENCOUNTERS, QUERY_HISTORY)

# Allowlist of locations for each kind of identifier, formatted as table.column.kind.
EXPECTED_PHI_LOCATIONS = (
    f"{PATIENTS.name}.ssn.SSN",
    f"{PATIENTS.name}.email.EMAIL",
    f"{PATIENTS.name}.phone.PHONE",
)

_LOCATION_COLUMNS = ["table_name", "column_name", "kind"]


class ScanTables:
    """Scan output tables: daily counts of all ``findings``, and ``alerts`` for unexpected ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.findings = CountTable(
            spark, f"{path}/findings", [*_LOCATION_COLUMNS, "event_date", "unexpected"]
        )
        self.alerts = StreamTable(spark, f"{path}/alerts")


def stream_phi_scan(
    streams: Mapping[Source, DataFrame],
    tables: ScanTables,
    lag: Lag = DEFAULT_LAG,
    expected_locations: Collection[str] = EXPECTED_PHI_LOCATIONS,
) -> StreamingQuery:
    """Scan all string columns of every incoming row for PHI. Matched values are never stored."""

    def scan_source(source: Source) -> DataFrame:
        timestamp_column = (
            "_cdc_timestamp" if isinstance(source, Entity) else "start_time"
        )
        return find_phi_matches(
            streams[source], to_date(timestamp_column).alias("event_date")
        )

    bind_inputs(tables.path, *streams.values())
    matches = union_with_label(
        {source.name: scan_source(source) for source in streams}
    ).withColumns(
        {
            "unexpected": ~concat_ws(".", *_LOCATION_COLUMNS).isin(*expected_locations),
            "row_count": lit(1),
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        findings = materialize(tables.findings.merge(batch_df))
        alerts = findings.filter("unexpected").withColumn("raised_at", localtimestamp())
        tables.alerts.add(alerts.drop("unexpected"), batch_id)
        tables.findings.add(findings, batch_id)

    return start(matches.writeStream.foreachBatch(process_batch), tables.path, lag)
