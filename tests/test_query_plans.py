"""Tests for physical plan properties that matter at scale, such as shuffles and pruning."""

import re

import pytest

from tests.support import at, make_cdc_record, write_landing_file, rows_scanned
from wardlake.plans.catalog import all_queries
from wardlake.sources.readers import source_path
from wardlake.sources.schemas import ENCOUNTERS, METERING


@pytest.fixture
def plan(spark, sample, capsys):
    def explain_query(name: str) -> str:
        all_queries()[name](spark, sample("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["stage_patients", "mask_columns", "query_cost", "policy_events"]
)
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_recent_labs_applies_window_group_limit_before_each_shuffle(plan):
    plan_text = plan("recent_labs")
    assert (
        "row_number(), 1, Partial" in plan_text
        and "row_number(), 20, Partial" in plan_text
    )
    assert count_plan_nodes(plan_text, "Exchange") == 2


@pytest.mark.parametrize("name", ["patient_360", "broken_references"])
def test_each_change_log_is_scanned_once_with_column_pruning(plan, name):
    plan_text = plan(name)
    assert count_plan_nodes(plan_text, "Scan parquet") == 5
    assert not any(
        column in plan_text for column in ("chief_complaint", "result_value", "ssn")
    )


@pytest.mark.parametrize("name", ["deidentify_patients", "deidentify_labs"])
def test_research_tables_do_not_recompute_snapshot_for_reference_date(plan, name):
    assert not re.search("Window|Subquery|Scan parquet", plan(name))


def test_time_filters_are_pushed_down(plan):
    assert "GreaterThanOrEqual(start_time,2024-01-30T00:00)" in plan("cost_today")
    assert "GreaterThanOrEqual(encounter_date,2024-01-29T23:59)" in plan("ed_census")


@pytest.mark.parametrize(
    "name", ["deidentify_labs", "dataset_profile", "scan_phi", "readmissions"]
)
def test_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan(name))


def test_cost_today_prunes_date_partitions(spark, tmp_path):
    for day in ("2024-01-28", "2024-01-29", "2024-01-30"):
        rows = [{"warehouse_name": "W", "start_time": at(day), "credits_used": 1}] * 10
        write_landing_file(
            f"{source_path(str(tmp_path), METERING)}/log_date={day}", METERING, rows
        )
    assert rows_scanned(all_queries()["cost_today"](spark, str(tmp_path))) == 10


def test_ed_census_skips_old_change_log_files(spark, tmp_path):
    for day in ("2022-01-30", "2023-01-30", "2024-01-30"):
        encounter = {"encounter_type": "EMERGENCY", "encounter_date": at(day)}
        rows = [
            make_cdc_record("INSERT", day, encounter_id=f"{day} {n}", **encounter)
            for n in range(10)
        ]
        write_landing_file(source_path(str(tmp_path), ENCOUNTERS), ENCOUNTERS, rows)
    assert rows_scanned(all_queries()["ed_census"](spark, str(tmp_path))) == 10
