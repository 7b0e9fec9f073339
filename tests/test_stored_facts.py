"""Tests for load checks and reports on the stored fact tables. All personal data is synthetic."""

import pytest

from tests.support import (
    index_by_key,
    make_cdc_record,
    create_data_dir,
    make_df,
    write_landing_file,
    values,
)
from tests.test_cli import run
from wardlake.jobs.facts import check_fact_load
from wardlake.jobs.refresh import refresh_facts
from wardlake.operators.access import ANALYST
from wardlake.operators.tags import tagged_access_review
from wardlake.plans.layers import AS_OF, Layers
from wardlake.sources.readers import read_table, source_path
from wardlake.sources.schemas import (
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    QUERY_HISTORY,
    STATE_GRANTS,
)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    """Paths to source data and fact tables for two patients, only one visible to the analyst."""
    base_dir = tmp_path_factory.mktemp("clinic")
    tables = {
        PATIENTS: [
            {"patient_id": patient_id, "state": state, "email": "ada@mail.example"}
            for patient_id, state in {"near": "ny", "far": "TX"}.items()
        ],
        ENCOUNTERS: [
            {"encounter_id": key, "patient_id": key} for key in ("near", "far")
        ],
        STATE_GRANTS: [{"user_name": "analyst", "state": "NY"}] * 2,
    }
    data_dir = create_data_dir(base_dir / "data", tables)
    refresh_facts(
        spark, Layers(spark, data_dir).raw_tables(*ENTITIES), f"{base_dir}/facts", AS_OF
    )
    return {"data": data_dir, "facts": f"{base_dir}/facts"}


@pytest.fixture
def analyst(clinic, tmp_path):
    return {
        "facts": clinic["facts"],
        "grants": source_path(clinic["data"], STATE_GRANTS),
        "user": "analyst",
        "role": ANALYST,
        "audit_log": f"{tmp_path}/log",
        "out": f"{tmp_path}/out",
    }


def test_check_fact_load_counts_rows_and_treats_missing_tables_as_empty(
    spark, clinic, tmp_path
):
    stored_rows = [
        {"patient_id": key} for key in ("near", "near", "near", "gone", "gone")
    ]
    write_landing_file(tmp_path / "patients_fact", "patient_id string", stored_rows)
    change_logs = Layers(spark, clinic["data"]).raw_tables(*ENTITIES)
    assert values(check_fact_load(spark, str(tmp_path), change_logs))[:3] == [
        ("encounters_fact", 0, 2, 2, 0, 0, False),
        ("lab_results_fact", 0, 0, 0, 0, 0, True),
        ("patients_fact", 5, 2, 1, 1, 3, False),
    ]


def test_check_facts_exits_nonzero_for_stale_load(spark, clinic, tmp_path):
    assert run("check-facts", **clinic) == 0
    updated_dir = create_data_dir(
        tmp_path / "later", {PATIENTS: [make_cdc_record(patient_id="new")]}
    )
    assert (
        run(
            "check-facts", data=updated_dir, facts=clinic["facts"], out=tmp_path / "out"
        )
        == 1
    )
    missing_counts = index_by_key(
        read_table(spark, f"{tmp_path}/out"), "table_name", "missing_rows"
    )
    assert missing_counts["patients_fact"] == 1


def test_only_patient_reports_are_row_filtered_and_all_reports_are_audited(
    spark, analyst
):
    assert run("fact-reports", **analyst) == 0
    assert values(read_table(spark, f"{analyst['out']}/patient_360"), "patient_id") == [
        "near"
    ]
    monthly_metrics = read_table(spark, f"{analyst['out']}/monthly_encounter_metrics")
    assert values(monthly_metrics, "unique_patients") == [2]
    audit_log = read_table(spark, analyst["audit_log"])
    assert set(values(audit_log, "user_name", "role_name")) == {("analyst", ANALYST)}
    assert index_by_key(audit_log, "object_name", "rows_accessed") == {
        "patient_360": 1,
        "high_risk_patients": 0,
        "monthly_encounter_metrics": 1,
        "top_medications": 0,
    }


def test_fact_sql_applies_row_access_and_masking_policies(spark, analyst):
    assert (
        run(
            "fact-sql",
            statement="SELECT patient_id, email FROM patients_fact",
            **analyst,
        )
        == 0
    )
    assert values(read_table(spark, analyst["out"])) == [("near", "ad***@mail.example")]


def test_reports_fail_when_fact_tables_are_missing(spark, analyst, tmp_path):
    assert run("fact-reports", **{**analyst, "facts": tmp_path / "nothing"}) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("classification", "category"), [("SECRET", "PCI"), ("PHI", "PHI")]
)
def test_unknown_tag_values_are_rejected(spark, classification, category):
    tags = {("DB",): classification}, {("DB",): category}
    with pytest.raises(ValueError, match="is not one of"):
        tagged_access_review(make_df(spark, QUERY_HISTORY, []), *tags, {}, AS_OF)
