"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_cdc_record,
    create_data_dir,
    make_df,
    write_landing_file,
    rows_scanned,
    run_sql,
    values,
)
from wardlake.cli.streams import stream_lab_alerts
from wardlake.jobs.ingest import ingest_change_log, load_as_changes
from wardlake.operators import skew
from wardlake.operators.spend_anomalies import cost_baseline
from wardlake.plans.catalog import all_queries, equivalent_sql
from wardlake.plans.layers import AS_OF, Layers
from wardlake.sources.readers import LogReloadedError, source_path
from wardlake.sources.schemas import (
    ENCOUNTERS,
    LAB_RESULTS,
    METERING,
    PATIENTS,
    QUERY_HISTORY,
)
from wardlake.streaming import (
    clinical,
    cost,
    evolution,
    phi,
    sinks,
    staging,
    state,
    summary,
)
from wardlake.streaming.sinks import CountTable, StreamTable, finish

TABLES = generate_edge_case_tables(seed=9)


def delete_last_commit(base_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = base_dir.rglob("_checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.fixture
def data(spark, tmp_path):
    return Layers(spark, create_data_dir(tmp_path / "data", {}))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(data, tmp_path):
    """Return a runner that lands three batches, restarts the job for each and replays one."""

    def run(start_query):
        for batch_index in range(3):
            for source, rows in TABLES.items():
                write_landing_file(
                    source_path(data.data_dir, source), source, rows[batch_index::3]
                )
            finish(start_query())
            if batch_index == 1:
                delete_last_commit(tmp_path)

    return run


def get_expected_from_sql(data, query_name):
    expected = run_sql(data.data_dir, equivalent_sql(all_queries()[query_name]))
    assert expected.num_rows > 0
    return expected


def test_staging_matches_batch(spark, data, out, deliver):
    deliver(
        lambda: staging.stream_staging(
            data.stream(PATIENTS), PATIENTS, out, None, AS_OF
        )
    )
    assert_same_rows(
        spark.read.parquet(out), get_expected_from_sql(data, "stage_patients")
    )


def test_current_state_matches_batch_and_is_read_from_state_table(data, deliver):
    table = data.state(LAB_RESULTS)
    deliver(lambda: state.stream_current_state(data.stream(LAB_RESULTS), table, None))
    assert_same_rows(table.read(), get_expected_from_sql(data, "cdc_current_state"))
    table.compact()
    current_df = data.current(LAB_RESULTS)
    assert all(table.folders()[0] in file for file in current_df.inputFiles())
    assert_same_rows(current_df, get_expected_from_sql(data, "cdc_current_state"))


def test_patient_summary_matches_batch(spark, data, out, deliver):
    def start_query():
        changes = {entity: data.stream(entity) for entity in summary.SUMMARY_ENTITIES}
        table = summary.SummaryTable(spark, out)
        return summary.stream_patient_summary(changes, table, None, AS_OF)

    deliver(start_query)
    assert_same_rows(
        summary.SummaryTable(spark, out).read(AS_OF),
        get_expected_from_sql(data, "patient_summary"),
    )


def test_summary_updates_only_affected_patients_on_reassignment_and_delete(
    spark, data, out, every_key_hot
):
    table = summary.SummaryTable(spark, out)

    def process_batch(day, patients, encounters):
        write_landing_file(source_path(data.data_dir, PATIENTS), PATIENTS, patients)
        write_landing_file(
            source_path(data.data_dir, ENCOUNTERS), ENCOUNTERS, encounters
        )
        changes = {entity: data.stream(entity) for entity in summary.SUMMARY_ENTITIES}
        finish(
            summary.stream_patient_summary(changes, table, None, at(f"2024-02-0{day}"))
        )
        summary_df = table.read(AS_OF).withColumn("day", F.day("summary_updated_at"))
        return index_by_key(summary_df, "patient_id", "total_encounters", "day")

    def make_encounter(encounter_id, patient_id):
        return {"encounter_id": encounter_id, "patient_id": patient_id}

    initial_patients = [{"patient_id": key} for key in ("old", "new", "gone", "idle")]
    process_batch(
        1,
        initial_patients,
        [
            make_encounter("moves", "old"),
            make_encounter("early", "late"),
            make_encounter("stays", "idle"),
        ],
    )
    patient_changes = [
        make_cdc_record("DELETE", patient_id="gone"),
        {"patient_id": "late"},
    ]
    expected = {"old": (0, 2), "new": (1, 2), "late": (1, 2), "idle": (1, 1)}
    assert (
        process_batch(2, patient_changes, [make_encounter("moves", "new")]) == expected
    )
    assert process_batch(3, [], [make_encounter("another", "old")]) == {
        **expected,
        "old": (1, 3),
    }


def test_ed_census_matches_batch(spark, data, out, deliver):
    table = clinical.census_table(spark, out)
    deliver(lambda: clinical.stream_ed_census(data.stream(ENCOUNTERS), table, None))
    assert_same_rows(table.read(), get_expected_from_sql(data, "stream_ed_census"))


def test_ed_census_deduplicates_encounters_with_watermark(spark, data, out):
    table = clinical.census_table(spark, out)
    for encounter_id in "aab":
        encounter = {
            "encounter_id": encounter_id,
            "encounter_type": "Emergency",
            "encounter_date": AS_OF,
        }
        write_landing_file(
            source_path(data.data_dir, ENCOUNTERS),
            ENCOUNTERS,
            [{**encounter, "patient_id": "P"}],
        )
    finish(
        clinical.stream_ed_census(data.stream(ENCOUNTERS, 1), table, None, "2 hours")
    )
    assert values(table.read()) == [(at("2024-01-30 23:00"), 2, 1)]


def test_critical_alerts_match_batch(spark, data, out, deliver, tmp_path):
    full_data = Layers(spark, create_data_dir(tmp_path / "whole", TABLES))
    table = StreamTable(spark, out)
    deliver(
        lambda: clinical.stream_critical_alerts(
            data.stream(LAB_RESULTS), lambda: full_data.current(PATIENTS), table, None
        )
    )
    assert_same_rows(
        table.read(), get_expected_from_sql(data, "stream_critical_alerts")
    )


def test_cost_anomalies_match_batch(spark, data, out, deliver, tmp_path):
    full_data = Layers(spark, create_data_dir(tmp_path / "whole", TABLES))
    baseline = cost_baseline(full_data.raw(METERING), AS_OF)
    table = cost.score_table(spark, out)
    deliver(
        lambda: cost.stream_cost_anomalies(data.stream(METERING), baseline, table, None)
    )
    assert_same_rows(table.read(), get_expected_from_sql(data, "stream_cost_anomalies"))


def test_runaway_queries_match_batch(spark, data, out, deliver):
    table = StreamTable(spark, out)
    deliver(
        lambda: cost.stream_runaway_queries(data.stream(QUERY_HISTORY), table, None)
    )
    assert_same_rows(
        table.read(), get_expected_from_sql(data, "stream_runaway_queries")
    )


def test_phi_scan_matches_batch_and_alerts_on_unexpected_findings(
    spark, data, out, deliver
):
    tables = phi.ScanTables(spark, out)

    def start_query():
        streams = {source: data.stream(source) for source in phi.SCANNED_SOURCES}
        return phi.stream_phi_scan(streams, tables, None)

    deliver(start_query)
    findings = tables.findings.read()
    expected = get_expected_from_sql(data, "stream_phi_scan")
    assert_same_rows(findings.select(*expected.column_names), expected)
    alert_counts, unexpected_counts = (
        values(df.groupBy("column_name", "kind").sum("row_count"))
        for df in (tables.alerts.read(), findings.filter("unexpected"))
    )
    assert alert_counts == unexpected_counts != []


def test_steady_phase_resumes_from_end_of_backfill(spark, tmp_path, out):
    table = state.BackfilledTable(spark, out, PATIENTS)
    landing_dir = str(tmp_path / "landing")
    history = [
        make_cdc_record(patient_id=key, city="old") for key in ("kept", "moved", "gone")
    ]
    write_landing_file(landing_dir, PATIENTS, history + history[:1])
    finish(state.backfill_then_stream(landing_dir, table, None))
    write_landing_file(
        landing_dir,
        PATIENTS,
        [make_cdc_record("UPDATE", patient_id="moved", city="new")],
    )
    write_landing_file(
        landing_dir, PATIENTS, [make_cdc_record("DELETE", patient_id="gone")]
    )
    write_landing_file(
        landing_dir,
        PATIENTS,
        [make_cdc_record("UPDATE", "2020-01-01", patient_id="gone", city="late")],
    )
    finish(state.run_phase(landing_dir, table, state.Phase.STEADY, files_per_batch=1))
    assert len(table.folders()) == 4
    assert index_by_key(
        table.read(), "patient_id", "city", "backfill_rows", "stream_rows"
    ) == {
        "kept": ("old", 2, 0),
        "moved": ("new", 1, 1),
    }


def test_schema_evolution_accepts_new_column_and_rejects_type_change(
    spark, tmp_path, out
):
    table = StreamTable(spark, out)
    landing_dir = str(tmp_path / "landing zone")
    write_landing_file(landing_dir, PATIENTS, [{"patient_id": "before"}])
    query = evolution.stream_evolving_log(landing_dir, table, lag="0 seconds")
    try:
        query.processAllAvailable()
        evolved_schema = f"pronoun string, {PATIENTS.ddl}"
        write_landing_file(
            landing_dir,
            evolved_schema,
            [make_cdc_record(patient_id="after", pronoun="they")],
        )
        query.processAllAvailable()
        write_landing_file(landing_dir, PATIENTS, [{"patient_id": "straggler"}])
        query.processAllAvailable()
    finally:
        query.stop()

    write_landing_file(
        landing_dir,
        f"pronoun int, {PATIENTS.ddl}",
        [make_cdc_record(patient_id="retyped", pronoun=3)],
    )
    with pytest.raises(StreamingQueryException, match="pronoun is int"):
        finish(evolution.stream_evolving_log(landing_dir, table, None))
    pronouns = index_by_key(StreamTable(spark, out).read(), "patient_id", "pronoun")
    assert pronouns == {"before": None, "after": "they", "straggler": None}


def test_stream_reads_incrementally_from_ingested_table(spark, tmp_path):
    layers = Layers(spark, f"{tmp_path}/raw")
    for patient_id in "ab":
        landing_dir = write_landing_file(
            tmp_path / "landing", PATIENTS, [{"patient_id": patient_id}]
        )
        ingest_change_log(spark, PATIENTS, landing_dir, layers.data_dir)
        finish(
            state.stream_current_state(
                layers.stream(PATIENTS), layers.state(PATIENTS), None
            )
        )
    assert values(layers.state(PATIENTS).read(), "patient_id") == ["a", "b"]


def test_small_batches_are_compacted_without_rewriting_large_first_batch(
    spark, out, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLD_PARTS", 3)
    monkeypatch.setattr(sinks, "LARGE_PART_BYTES", 0)
    table = CountTable(spark, out, ["id"])
    for batch_id, row_count in enumerate([50_000, 1, 2, 3, 4, 5]):
        table.add(spark.range(row_count).withColumn("seen", lit(1)), batch_id)
        if batch_id == 0:
            (first_batch_dir,) = table.folders()
    assert len(table.folders()) <= 4 and table.folders()[0] == first_batch_dir
    for limit in (100, 1):
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
        counts = index_by_key(table.read(), "id", "seen")
        assert len(counts) == 50_000 and [counts[key] for key in range(7)] == [
            6,
            5,
            4,
            3,
            2,
            1,
            1,
        ]


def test_queries_include_changes_landed_after_last_batch(spark, data):
    def make_lab_update(lab_result_id, patient_id, captured_at=AS_OF, **fields):
        return make_cdc_record(
            "UPDATE",
            captured_at,
            lab_result_id=lab_result_id,
            patient_id=patient_id,
            **fields,
        )

    labs_dir = source_path(data.data_dir, LAB_RESULTS)
    write_landing_file(
        source_path(data.data_dir, PATIENTS), PATIENTS, [{"patient_id": "P"}]
    )
    write_landing_file(
        labs_dir,
        LAB_RESULTS,
        [
            make_lab_update("stays", "P"),
            make_lab_update("moves", "P"),
            make_lab_update("other", "Q"),
        ],
    )
    finish(
        state.stream_current_state(
            data.stream(LAB_RESULTS), data.state(LAB_RESULTS), None
        )
    )
    critical_result = make_lab_update(
        "new", "P", abnormal_flag="CRITICAL", test_date=AS_OF
    )
    write_landing_file(
        labs_dir,
        LAB_RESULTS,
        [
            critical_result,
            make_lab_update("moves", "Q"),
            make_lab_update("other", "P", "2020-01-01"),
        ],
    )

    _empty_file, consumed_file, pending_file = sorted(
        data.raw(LAB_RESULTS).inputFiles()
    )
    assert {consumed_file, pending_file} & set(
        data.current(LAB_RESULTS).inputFiles()
    ) == {pending_file}
    alerts = all_queries()["critical_lab_alerts"](spark, data.data_dir)
    assert values(alerts, "lab_result_id") == ["new"]
    assert values(data.curated_for(LAB_RESULTS, ["P"]), "lab_result_id") == [
        "new",
        "stays",
    ]


def load(layers, *patient_ids, failing=False):
    """Load patients. With ``failing``, the encounters write fails after patients are written."""
    extracts = {
        PATIENTS: make_df(
            layers.spark, PATIENTS, [{"patient_id": key} for key in patient_ids]
        )
    }
    if failing:
        error_column = raise_error(lit("lost")).cast("string")
        extracts[ENCOUNTERS] = make_df(layers.spark, ENCOUNTERS, [{}]).withColumn(
            "facility_id", error_column
        )
    load_as_changes(layers.spark, extracts, layers.data_dir, AS_OF)


def test_streams_ignore_superseded_and_failed_loads(spark, tmp_path):
    layers = Layers(spark, f"{tmp_path}/raw data")

    def run_state_stream():
        finish(
            state.stream_current_state(
                layers.stream(PATIENTS), layers.state(PATIENTS), None
            )
        )
        return values(layers.state(PATIENTS).read(), "patient_id")

    def run_staging_stream(sink_name):
        finish(
            staging.stream_staging(
                layers.stream(PATIENTS), PATIENTS, f"{tmp_path}/{sink_name}", None
            )
        )
        return values(spark.read.parquet(f"{tmp_path}/{sink_name}"), "patient_id")

    load(layers, "keep", "old")
    assert run_state_stream() == run_staging_stream("early") == ["keep", "old"]
    load(layers, "keep")
    with pytest.raises(PySparkException):
        load(layers, "failed", failing=True)
    landing_dir = write_landing_file(
        tmp_path / "landing", PATIENTS, [{"patient_id": "later"}]
    )
    ingest_change_log(spark, PATIENTS, landing_dir, layers.data_dir)

    assert values(layers.current(PATIENTS), "patient_id") == ["keep", "later"]
    assert run_state_stream() == run_staging_stream("fresh") == ["keep", "later"]
    assert layers.state(PATIENTS).unconsumed(layers.raw(PATIENTS)) is None
    with pytest.raises(LogReloadedError):
        run_staging_stream("early")


def test_full_reload_fails_running_stream(spark, tmp_path, out):
    layers = Layers(spark, f"{tmp_path}/raw")
    load(layers, "old")
    query = staging.stream_staging(layers.stream(PATIENTS), PATIENTS, out, "0 seconds")
    try:
        query.processAllAvailable()
        load(layers, "new")
        with pytest.raises(StreamingQueryException, match="loaded anew"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert values(spark.read.parquet(out), "patient_id") == ["old"]


def test_lab_result_with_late_arriving_patient_alerts_exactly_once(spark, data, out):
    def ingest_and_get_alerts(source, row):
        write_landing_file(source_path(data.data_dir, source), source, [row])
        stream_lab_alerts(spark, data.data_dir, out, lag="once")
        return values(StreamTable(spark, out).read(), "lab_result_id")

    lab_result = make_cdc_record(
        lab_result_id="L", patient_id="P", abnormal_flag="Critical", test_date=AS_OF
    )
    assert ingest_and_get_alerts(LAB_RESULTS, lab_result) == []
    assert ingest_and_get_alerts(PATIENTS, {"patient_id": "P"}) == ["L"]
    delete_last_commit(Path(out))
    assert ingest_and_get_alerts(LAB_RESULTS, lab_result) == ["L"]


def test_lookups_on_compacted_state_avoid_full_scan(spark, out):
    empty_df = make_df(spark, LAB_RESULTS, []).drop(
        "lab_result_id", "patient_id", "_cdc_operation"
    )
    id_exprs = (
        "sha1(string(id)) AS lab_result_id",
        "string(id % 100000) AS patient_id",
    )
    df = spark.range(400_000).selectExpr(*id_exprs, "'INSERT' AS _cdc_operation")
    df = df.unionByName(empty_df, allowMissingColumns=True)
    table = state.StateTable(spark, out, LAB_RESULTS)
    table.add(df, 0)
    table.add(df.limit(1), 1)
    table.compact()
    assert rows_scanned(table.read().filter("patient_id = '777'")) < 50_000
    assert rows_scanned(table.lookup(spark.range(1).selectExpr(id_exprs[0]))) < 100_000
