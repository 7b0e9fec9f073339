"""Tests for sinks: atomic table writes, CSV exports and the shared directory."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, xxhash64

from tests.support import assert_same_rows, make_df, write_landing_file, values
from wardlake.session import run_concurrently, get_shared_dir, new_work_dir
from wardlake.sources.csv_export import MANIFEST, CsvExport, export_csv
from wardlake.sources.readers import read_table
from wardlake.sources.schemas import to_ddl
from wardlake.sources.tables import Table, write_clustered
from wardlake.streaming.sinks import UpsertTable


def test_replace_and_append(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    first_version_df = table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(spark.range(10, 12))
    table.append_new(spark.range(11, 13).union(spark.range(12, 13)), ["id"])
    assert values(Table(spark, str(tmp_path)).read(), "id") == [10, 11, 12]
    assert values(first_version_df, "id") == [0, 1]
    written_dirs = {str(path) for path in tmp_path.glob("0*")}
    assert (
        written_dirs - set(table.superseded()) == set(table.folders()) != written_dirs
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert values(table.read(), "id") == [0, 1]


def test_append_rejects_directory_with_plain_parquet_files(spark, tmp_path):
    write_landing_file(tmp_path, "id long", [{"id": 1}])
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).append(spark.range(1))
    assert values(read_table(spark, str(tmp_path)), "id") == [1]


def test_read_table_rejects_upsert_table(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), ["id"]).add(spark.range(1), batch_id=0)
    with pytest.raises(ValueError, match="by key"):
        read_table(spark, str(tmp_path))


def test_concurrent_appends_are_all_committed(spark, tmp_path):
    def append_row(row_id):
        Table(spark, str(tmp_path)).append(spark.range(row_id, row_id + 1))

    run_concurrently(spark, append_row, range(5))
    assert values(Table(spark, str(tmp_path)).read(), "id") == [0, 1, 2, 3, 4]


def test_clustered_files_cover_disjoint_sorted_ranges(spark, tmp_path):
    df = spark.range(400_000).select(xxhash64("id").alias("key"))
    files = write_clustered(df, str(tmp_path), ["key"]).inputFiles()
    keys_per_file = sorted(pq.read_table(file)["key"].to_pylist() for file in files)
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(files) > 1 and len(keys) == 400_000 and keys == sorted(keys)


def test_csv_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    columns = {
        "first": "string",
        "day": "date",
        "moment": "timestamp_ntz",
        "last": "string",
    }
    strings = [
        None,
        "",
        " ",
        "\t pad ",
        '"',
        '""',
        '",',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "\\N",
    ]
    strings += ["null", "007", "#1", "first", "é🙂", "x" * 70_000]
    strings += ["a\nb", "a\r\nb", "\r", "a\r", "\n", "\ufeff", "\x00"]
    time_fields = [
        {},
        {"day": date(1, 1, 1), "moment": datetime(9999, 12, 31, 23, 59, 59, 999_999)},
        {"day": date(1582, 10, 10), "moment": datetime(2023, 3, 12, 2, 30, 0, 1)},
    ]
    rows = [
        {"first": a, "last": b, **fields}
        for a, b, fields in product(strings, strings, time_fields)
    ]
    df = make_df(spark, to_ddl(columns), rows)
    export_csv(df.limit(5), str(tmp_path))
    export_csv(df, str(tmp_path))
    export = CsvExport(spark, str(tmp_path), columns)
    assert_same_rows(export.read(), df)
    manifest_paths = [
        tmp_path / name for name in (tmp_path / MANIFEST).read_text().splitlines()
    ]
    assert manifest_paths == sorted(Path(export.folders()[0]).glob("*.csv")) != []
    for file in manifest_paths:
        assert file.read_bytes().startswith(b"first,day,moment,last\n")


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
