"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.operators import readmissions, skew
from wardlake.plans.catalog import Query
from wardlake.sources.readers import source_path
from wardlake.sources.schemas import SOURCES, Entity, Source
from wardlake.streaming import sinks

_landing_sequence = count(1)


def lower_skew_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower thresholds so small inputs exercise the code paths for skewed keys and large tables."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(skew, "MAX_SLICES", 6)
    monkeypatch.setattr(skew, "MAX_SCANNED_KEYS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(readmissions, "BLOCK_SIZE", 3)
    monkeypatch.setattr(sinks, "LARGE_PART_BYTES", 0)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_cdc_record(
    operation: str = "INSERT", captured_at: str | datetime = "2024-01-01", **fields
) -> dict:
    """Build a CDC record with the next landing sequence number."""
    timestamp = at(captured_at) if isinstance(captured_at, str) else captured_at
    cdc_metadata = {"_cdc_timestamp": timestamp, "_cdc_seq": next(_landing_sequence)}
    return {"_cdc_operation": operation, **cdc_metadata, **fields}


def _to_arrow_table(source_or_ddl: Source | str, rows: Iterable[Mapping]) -> pa.Table:
    ddl = source_or_ddl if isinstance(source_or_ddl, str) else source_or_ddl.ddl
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    rows = [
        make_cdc_record(**row) if isinstance(source_or_ddl, Entity) else row
        for row in rows
    ]
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, source_or_ddl: Source | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame using a source's schema or a DDL string. Omitted columns are null."""
    ddl = source_or_ddl if isinstance(source_or_ddl, str) else source_or_ddl.ddl
    return spark.createDataFrame(
        _to_arrow_table(source_or_ddl, rows), StructType.fromDDL(ddl)
    )


def write_landing_file(
    directory: Path | str, source_or_ddl: Source | str, rows: Iterable[Mapping]
) -> str:
    """Add a Parquet file to ``directory`` atomically, so streams never read a partial file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_file = Path(directory) / "_draft"
    pq.write_table(_to_arrow_table(source_or_ddl, rows), temp_file)
    temp_file.rename(temp_file.with_name(f"{next(_landing_sequence):08d}.parquet"))
    return str(directory)


def create_data_dir(data_dir: Path, tables: Mapping[Source, Iterable[Mapping]]) -> str:
    """Create a data directory with the given rows and an empty table for every other source."""
    for source in SOURCES:
        write_landing_file(
            source_path(str(data_dir), source), source, tables.get(source, [])
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several (all by default)."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value or tuple of values. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows Spark scans to compute ``df``."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        df.collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", True)
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def run_selected_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Query],
    data_dir: str,
) -> dict[str, Future]:
    """Concurrently run the queries named by the selected tests that use the calling fixture.

    Small queries spend most of their time waiting, so this is much faster than running them
    sequentially. A query's exception is stored in its future and raised by its own test.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        return {name: pool.submit(run_query, name) for name in query_names}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    names_and_types = [
        [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]
        for table in tables
    ]
    assert names_and_types[0] == names_and_types[1]

    def sort_key(row: dict) -> tuple:
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [value for value in row.values() if isinstance(value, float)]

    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=sort_key) for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or all(
            map(_is_close, row.values(), other.values())
        ), f"{row} != {other}"


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
