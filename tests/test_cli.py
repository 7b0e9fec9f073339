"""Tests for CLI commands and their exit codes."""

import pytest

from tests.support import write_landing_file, values
from wardlake.cli.main import MAX_DISPLAY_ROWS, main
from wardlake.sources.tables import Table


def run(command: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *flags])


def test_query_uses_as_of_date_and_writes_result(spark, sample, tmp_path):
    data_dir = sample("sf0.001")
    assert (
        run(
            "query",
            name="daily_cost_total",
            data=data_dir,
            as_of="2024-01-15",
            out=tmp_path,
        )
        == 0
    )
    assert (
        str(values(Table(spark, str(tmp_path)).read(), "usage_date")[0]) == "2024-01-15"
    )


def test_generated_data_can_be_queried_but_not_overwritten(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    assert run("generate", out=data_dir, patients=30) == 0
    assert run("generate", out=data_dir, patients=5) == 1
    assert run("query", name="patient_dashboard", data=data_dir, out=output_dir) == 0
    encounter_counts = values(Table(spark, str(output_dir)).read(), "total_encounters")
    assert len(encounter_counts) == 30 and min(encounter_counts) >= 1


def test_research_query_does_not_fall_back_to_demo_key(spark, sample):
    assert run("query", name="deidentify_labs", data=sample("sf0.001")) == 1


def test_sql_exposes_fact_tables_and_redaction_function(spark, sample, capsys):
    statement = """
        SELECT DISTINCT redact_clinical_notes('Seen on 2024-01-02') AS note
        FROM patients_fact JOIN curated_encounters USING (patient_id)"""
    assert run("sql", statement=statement, data=sample("sf0.001")) == 0
    assert "Seen on [REDACTED]" in capsys.readouterr().out


def test_saved_spend_model_reproduces_training_scores(spark, sample, tmp_path, capsys):
    options = {"data": sample("sf0.01"), "as_of": "2024-01-30T23:59", "days": 7}
    assert run("train-spend", out=tmp_path, **options) == 0
    training_output = sorted(capsys.readouterr().out.splitlines())
    assert run("score-spend", model=tmp_path / "model", **options) == 0
    assert sorted(capsys.readouterr().out.splitlines()) == training_output
    assert any("true" in line for line in training_output)
    assert (
        run(
            "score-spend", model=tmp_path / "model", out=tmp_path / "unusual", **options
        )
        == 0
    )
    scores_df, anomalies_df = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("scores", "unusual")
    )
    assert values(scores_df.filter("is_anomaly")) == values(anomalies_df)


def test_failed_refresh_is_logged_and_returns_exit_code_1(spark, tmp_path):
    paths = {name: tmp_path / name for name in ("data", "facts", "audit_log")}
    assert run("refresh", user="scheduler", **paths) == 1
    assert values(Table(spark, f"{tmp_path}/audit_log").read(), "execution_status") == [
        "FAIL"
    ]


def test_restore_before_first_snapshot_leaves_table_unchanged(spark, tmp_path):
    source_dir = write_landing_file(tmp_path / "source", "id long", [{"id": 1}])
    backup_dir = tmp_path / "backups"
    assert (
        run(
            "snapshot",
            source=source_dir,
            backups=backup_dir,
            user="keeper",
            as_of="2024-01-02",
        )
        == 0
    )
    assert (
        run("restore", backups=backup_dir, out=tmp_path / "out", as_of="2024-01-03")
        == 0
    )
    assert (
        run("restore", backups=backup_dir, out=tmp_path / "out", as_of="2024-01-01")
        == 1
    )
    assert values(Table(spark, f"{tmp_path}/out").read(), "id") == [1]
    assert run("check-backups", backups=backup_dir, out=tmp_path / "checks") == 0
    assert values(Table(spark, f"{tmp_path}/checks/integrity").read(), "intact") == [
        True
    ]


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [("monitor", {"facts": "none"}, "freshness"), ("cost-report", {"days": 60}, "")],
)
def test_long_report_is_written_without_truncation(
    spark, sample, tmp_path, command, options, table
):
    cli_options = {
        "data": sample("sf0.1"),
        "as_of": "2024-01-30",
        "out": tmp_path,
        **options,
    }
    assert run(command, **cli_options) == 0
    assert Table(spark, f"{tmp_path}/{table}").read().count() >= MAX_DISPLAY_ROWS
