"""Tests for batch job outputs, idempotency and failure handling."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    at,
    index_by_key,
    make_cdc_record,
    create_data_dir,
    make_df,
    write_landing_file,
    values,
)
from wardlake.jobs import cost, ingest, refresh
from wardlake.jobs.audit_log import AuditTrail, append_audit_events
from wardlake.operators.access import ENGINEER, Principal
from wardlake.plans.ingestion.queries import initial_load
from wardlake.plans.layers import AS_OF, Layers
from wardlake.sources import schemas
from wardlake.sources.readers import source_path
from wardlake.sources.schemas import (
    ENCOUNTERS,
    METERING,
    PATIENTS,
    QUERY_HISTORY,
    SchemaError,
)
from wardlake.sources.tables import Table

RUNNER = Principal("scheduler", ENGINEER)


def test_ingest_deduplicates_changes_and_quarantines_invalid_rows_with_reason(
    spark, tmp_path
):
    landing_dir = f"{tmp_path}/landing"
    target_dir = f"{tmp_path}/raw"
    valid_row = make_cdc_record(encounter_id="good", patient_id="P")
    invalid_rows = [
        make_cdc_record(encounter_id="orphan"),
        make_cdc_record("upsert", encounter_id="odd", patient_id="P"),
    ]
    write_landing_file(
        landing_dir, ENCOUNTERS, [valid_row, valid_row, *invalid_rows, *invalid_rows]
    )
    ingest.ingest_change_log(spark, ENCOUNTERS, landing_dir, target_dir)
    write_landing_file(
        landing_dir,
        ENCOUNTERS,
        [valid_row, make_cdc_record("DELETE", encounter_id="gone")],
    )
    ingest.ingest_change_log(spark, ENCOUNTERS, landing_dir, target_dir)

    assert values(Layers(spark, target_dir).raw(ENCOUNTERS), "encounter_id") == [
        "gone",
        "good",
    ]
    quarantined_df = ingest.get_quarantine_table(spark, target_dir, ENCOUNTERS).read()
    assert index_by_key(quarantined_df, "encounter_id", "reason") == {
        "orphan": "no patient",
        "odd": "unknown operation",
    }


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("`ssn` string, ", "", "ssn is missing"),
        ("`zip_code` string", "zip_code int", "is int"),
    ],
)
def test_ingest_rejects_schema_mismatch(spark, tmp_path, old, new, complaint):
    landing_dir = write_landing_file(
        tmp_path / "landing",
        PATIENTS.ddl.replace(old, new),
        [make_cdc_record(patient_id="P")],
    )
    with pytest.raises(SchemaError, match=complaint):
        ingest.ingest_change_log(spark, PATIENTS, landing_dir, f"{tmp_path}/raw")
    assert not (tmp_path / "raw").exists()


@pytest.mark.parametrize(
    ("entity", "column"),
    [
        *((PATIENTS, name) for name in ("ssn", "date_of_birth", "deleted_at")),
        *(
            (ENCOUNTERS, name)
            for name in ("total_charges", "secondary_diagnosis_codes")
        ),
        (schemas.VITAL_SIGNS, "heart_rate"),
    ],
)
def test_ingest_detects_file_with_missing_column_among_valid_files(
    spark, tmp_path, entity, column
):
    incomplete_ddl = schemas.to_ddl(
        {name: dtype for name, dtype in entity.columns.items() if name != column}
    )
    for ddl in (entity.ddl, incomplete_ddl, entity.ddl):
        landing_dir = write_landing_file(
            tmp_path / "landing", ddl, [make_cdc_record(patient_id="P")]
        )
    with pytest.raises(SchemaError, match=f"{column} is missing in .*landing"):
        ingest.ingest_change_log(spark, entity, landing_dir, f"{tmp_path}/raw")
    assert not (tmp_path / "raw").exists()


def test_initial_load_emits_one_insert_per_current_record(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, generate_edge_case_tables(seed=5))
    loaded_df = initial_load(spark, data_dir)
    assert set(values(loaded_df, "_cdc_operation", "_cdc_timestamp")) == {
        ("INSERT", AS_OF)
    }
    for entity in schemas.CURATED_ENTITIES:
        change_log_df = loaded_df.filter(loaded_df.table_name == entity.name)
        lifecycle_cols = schemas.LIFECYCLE_COLUMNS
        expected = index_by_key(
            Layers(spark, data_dir).current(entity),
            entity.key,
            "patient_id",
            *lifecycle_cols,
        )
        assert (
            index_by_key(change_log_df, "record_id", "patient_id", *lifecycle_cols)
            == expected
        )
        assert len(set(values(change_log_df, "_cdc_seq")) - {None}) == len(expected)


def test_load_overwrites_all_change_logs_or_none(spark, tmp_path):
    def load(patient_id, encounters_df):
        patients_df = make_df(spark, PATIENTS, [{"patient_id": patient_id}])
        extracts = {PATIENTS: patients_df, ENCOUNTERS: encounters_df}
        ingest.load_as_changes(spark, extracts, str(tmp_path), AS_OF)

    valid_df = make_df(spark, ENCOUNTERS, [{"encounter_id": "E"}])
    load("first", valid_df)
    load("second", valid_df)
    with pytest.raises(SchemaError):
        load("third", valid_df.drop("facility_id"))
    with pytest.raises(PySparkException):
        load(
            "fourth",
            valid_df.withColumn("facility_id", raise_error(lit("lost")).cast("string")),
        )
    assert values(Layers(spark, str(tmp_path)).raw(PATIENTS), "patient_id") == [
        "second"
    ]


def test_first_change_after_load_is_not_treated_as_duplicate(spark, tmp_path):
    layers = Layers(spark, f"{tmp_path}/raw")
    extract_df = make_df(
        spark, PATIENTS, [{"patient_id": "P", "city": "old"}]
    ).coalesce(1)
    ingest.load_as_changes(spark, {PATIENTS: extract_df}, layers.data_dir, AS_OF)
    first_change = make_cdc_record(
        "UPDATE", AS_OF, patient_id="P", city="new", _cdc_seq=0
    )
    landing_dir = write_landing_file(tmp_path / "landing", PATIENTS, [first_change])
    ingest.ingest_change_log(spark, PATIENTS, landing_dir, layers.data_dir)
    assert values(layers.current(PATIENTS), "city") == ["new"]


def test_refresh_advances_watermarks_only_after_facts_are_written(
    spark, tmp_path, monkeypatch
):
    audit = AuditTrail(spark, f"{tmp_path}/log", RUNNER, AS_OF)
    facts_dir = f"{tmp_path}/facts"
    data_dir = create_data_dir(tmp_path / "data", {PATIENTS: [{"patient_id": "P"}]})

    def run_refresh():
        metrics_df = refresh.run_analytics_refresh(data_dir, facts_dir, audit)
        return values(
            metrics_df.filter(metrics_df.subject.startswith("patient")),
            "metric",
            "value",
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "write_clustered", lambda *_: 1 / 0)
        run_refresh()
    assert run_refresh() == [("fact_rows", 1), ("pending_changes", 1)]
    assert run_refresh() == [("pending_changes", 0)]
    late_arriving_change = make_cdc_record("INSERT", "2020-01-01", patient_id="Q")
    write_landing_file(
        source_path(data_dir, PATIENTS), PATIENTS, [late_arriving_change]
    )
    assert run_refresh() == [("fact_rows", 2), ("pending_changes", 1)]
    first_encounter_df = make_df(spark, ENCOUNTERS, [late_arriving_change])
    watermark = refresh.read_watermarks(spark, facts_dir)[ENCOUNTERS.name]
    assert first_encounter_df.filter(watermark.pending()).count() == 1

    entries = values(Table(spark, audit.path).read(), "execution_status", "query_text")
    assert entries[0] == ("FAIL", "REFRESH_FAILED: ZeroDivisionError")
    assert [text.split(": ")[0] for _, text in entries[1:]] == (
        ["BACKLOG"] * 4
        + ["FACTS_REBUILT"] * 2
        + ["REFRESH_FINISHED"] * 3
        + ["WEEKLY_CREDITS"] * 3
    )


def test_audit_log_preserves_existing_entries(spark, tmp_path):
    def append_events(query_ids, principal):
        events_df = make_df(
            spark, "query_id string", [{"query_id": query_id} for query_id in query_ids]
        )
        audit_log_df = append_audit_events(events_df, str(tmp_path), principal, AS_OF)
        return index_by_key(
            audit_log_df, "query_id", "user_name", "event_timestamp", "log_id"
        )

    first = append_events("ab", RUNNER)
    second = append_events("bc", Principal("someone else", ENGINEER))
    assert first["a"][:2] == ("scheduler", AS_OF)
    assert second == {**first, "c": ("someone else", AS_OF, second["c"][2])}


def test_audit_log_records_access_per_user_and_deduplicates_queries(spark, tmp_path):
    def append_event(event, principal, as_of, run_id=None):
        events_df = make_df(
            spark, schemas.to_ddl(dict.fromkeys(event, "string")), [event]
        )
        return values(
            append_audit_events(events_df, str(tmp_path), principal, as_of, run_id),
            "user_name",
        )

    access_event = {"object_name": "patients"}
    other_user = Principal("other", ENGINEER)
    assert (
        append_event(access_event, RUNNER, AS_OF)
        == append_event(access_event, RUNNER, AS_OF)
        == ["scheduler"]
    )
    for timestamp in (AS_OF, AS_OF + timedelta(1)):
        assert append_event(access_event, other_user, timestamp, run_id="7") == [
            "other",
            "scheduler",
        ]
    for status in ("RUNNING", "SUCCESS"):
        assert (
            len(
                append_event(
                    {"query_id": "q", "execution_status": status}, RUNNER, AS_OF
                )
            )
            == 3
        )


def make_metering_df(spark, credits_by_days_ago):
    rows = [
        {
            "warehouse_name": "W",
            "start_time": AS_OF - timedelta(days_ago),
            "credits_used": Decimal(credits),
        }
        for days_ago, credits in credits_by_days_ago.items()
    ]
    return make_df(spark, METERING, rows)


def test_cost_check_uses_stored_baseline_and_alerts_once_per_timestamp(spark, tmp_path):
    paths = f"{tmp_path}/baseline", f"{tmp_path}/alerts"
    cost.refresh_baseline(
        make_metering_df(spark, {1: 9, 2: 10, 3: 11}), paths[0], AS_OF
    )

    def run_check(credits_today, check_time):
        alerts_df = cost.check_costs(
            make_metering_df(spark, {0: credits_today}),
            *paths,
            at(f"2024-01-30 {check_time}"),
        )
        return [timestamp.hour for timestamp in values(alerts_df, "alert_timestamp")]

    assert run_check("12", "09:00") == []
    assert run_check("12.0001", "10:00") == [10]
    assert run_check("50", "10:00") == [10]
    assert run_check("50", "11:00") == [10, 11]


def test_usage_history_rerun_overwrites_only_reprocessed_dates(spark, tmp_path):
    history_df = make_df(spark, QUERY_HISTORY, [])
    cost.update_usage_history(
        make_metering_df(spark, {2: 1, 1: 2}), history_df, str(tmp_path)
    )
    usage_df = cost.update_usage_history(
        make_metering_df(spark, {1: 5, 0: 7}), history_df, str(tmp_path)
    )
    assert [
        credits for _, credits in values(usage_df, "usage_date", "credits_used")
    ] == [1, 5, 7]
