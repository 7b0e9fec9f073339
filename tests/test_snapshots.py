"""Tests for retention snapshots: immutability, point-in-time restore and tamper detection."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_cdc_record,
    create_data_dir,
    make_df,
    values,
)
from wardlake.jobs.backups import backfill_snapshots
from wardlake.operators import retention
from wardlake.plans.layers import AS_OF, Layers
from wardlake.plans.retention.queries import retention_snapshot
from wardlake.sources.schemas import PATIENTS
from wardlake.sources.snapshots import STAMP_COLUMNS, SnapshotStore


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def test_snapshot_preserves_all_records(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, generate_edge_case_tables(seed=7))
    snapshot = retention_snapshot(spark, data_dir)
    records = Layers(spark, data_dir).records(PATIENTS)
    assert_same_rows(snapshot.drop(*STAMP_COLUMNS), records)
    metadata = index_by_key(snapshot, *STAMP_COLUMNS)
    assert None not in metadata
    assert set(metadata.values()) == {(AS_OF, "backup_service", date(2031, 1, 30))}


def test_snapshot_is_snappy_parquet_and_cannot_be_overwritten(spark, store, tmp_path):
    leap_day = at("2024-02-29")
    store.take(spark.range(3), leap_day, "keeper")
    with pytest.raises(FileExistsError):
        store.take(spark.range(9), leap_day, "intruder")
    assert values(store.manifest(), "row_count", "retention_until") == [
        (3, date(2031, 2, 28))
    ]
    assert set(values(store.restore_as_of(leap_day), "retention_until")) == {
        date(2031, 2, 28)
    }
    file = next(tmp_path.rglob("*.parquet"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_failed_write_leaves_no_snapshot_and_can_be_retried(spark, store):
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        store.take(failing_df, AS_OF, "keeper")
    assert store.manifest().isEmpty()
    store.take(spark.range(2), AS_OF, "keeper")
    assert values(store.restore_as_of(AS_OF), "id") == [0, 1]


def test_restore_uses_latest_snapshot_at_or_before_timestamp(spark, store):
    for day, row_count in {"2024-01-10": 1, "2024-01-30": 2, "2024-01-20": 0}.items():
        store.take(spark.range(row_count), at(day), "keeper")
    timestamps = [at(f"2024-01-{day:02d}") for day in (9, 10, 25, 31)]
    restored = [
        values(store.restore_as_of(timestamp), "id") for timestamp in timestamps
    ]
    assert restored == [[], [0], [], [0, 1]]


def test_backfilled_snapshots_derive_retention_status_from_snapshot_date(spark, store):
    change_log = make_df(
        spark, PATIENTS, [make_cdc_record("INSERT", "2017-01-29", patient_id="P")]
    )
    days = ["2017-01-28", "2017-01-29", "2017-01-30", "2022-01-30", "2022-01-31"]
    backfill_snapshots(
        change_log, "patient_id", store, [at(day) for day in days], "keeper"
    )
    report = values(retention.retention_report(store.manifest(), AS_OF))
    assert [(locked, expired, is_old) for *_, locked, expired, is_old in report] == [
        (0, 0, True),
        (0, 1, True),
        (1, 0, True),
        (1, 0, True),
        (1, 0, False),
    ]
    assert values(retention.snapshot_integrity(store), "intact") == [True] * 5


def test_verify_snapshot_detects_altered_missing_and_added_rows(spark, store):
    schema = "id string, a string, b string, codes array<string>, moment timestamp_ntz"
    base_row = {"a": "x", "codes": ["1", None], "moment": at("2024-01-01")}
    edits = {
        "same": {},
        "moved": {"a": None, "b": "x"},
        "empty": {"b": ""},
        "reordered": {"codes": [None, "1"]},
        "microsecond": {"moment": at("2024-01-01 00:00:00.000001")},
    }
    original_rows = [{"id": name, **base_row} for name in [*edits, "gone"]]
    store.take(make_df(spark, schema, original_rows), AS_OF, "keeper")
    current_rows = [
        {"id": name, **base_row, **edit} for name, edit in {**edits, "new": {}}.items()
    ]
    findings = retention.verify_snapshot(
        store.latest(AS_OF), make_df(spark, schema, current_rows), "id"
    )
    assert index_by_key(findings, "id", "finding") == {
        **dict.fromkeys(["moved", "empty", "reordered", "microsecond"], "ALTERED"),
        "gone": "MISSING",
        "new": "ADDED",
    }


@pytest.mark.parametrize(
    ("tamper", "found", "altered"),
    [
        (lambda table: table.slice(1), 2, 0),
        (lambda table: table.take([0, 0, 1]), 3, 0),
        (lambda table: table.drop_columns("id").append_column("id", [[0, 1, 7]]), 3, 1),
        (
            lambda table: table.set_column(
                2, "backup_user", [["keeper", "forger", None]]
            ),
            3,
            2,
        ),
        (
            lambda table: table.set_column(
                3, "retention_until", [[date(2000, 1, 1)] * 3]
            ),
            3,
            3,
        ),
    ],
    ids=["removed", "replaced by a copy", "edited", "other user", "shorter retention"],
)
def test_integrity_check_detects_tampered_files(
    spark, store, tmp_path, tamper, found, altered
):
    store.take(spark.range(0, 3, numPartitions=1), AS_OF, "keeper")
    (file,) = tmp_path.rglob("*.parquet")
    pq.write_table(tamper(pq.ParquetFile(file).read()), file)
    file.with_name(f".{file.name}.crc").unlink()
    report = retention.snapshot_integrity(store)
    assert values(report, "rows_found", "altered_rows", "intact") == [
        (found, altered, False)
    ]


def test_integrity_check_handles_mixed_schemas_and_empty_snapshots(spark, store):
    evolved_df = spark.range(3).withColumn("added", lit("x"))
    for day, df in enumerate(
        [spark.range(2), evolved_df, make_df(spark, "a int", [])], start=1
    ):
        store.take(df, at(f"2024-01-0{day}"), "keeper")
    report = retention.snapshot_integrity(store)
    assert values(report, "rows_found", "intact") == [(0, True), (2, True), (3, True)]
