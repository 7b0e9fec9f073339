"""Tests for clinical query edge cases and the accuracy of approximate aggregates."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    create_data_dir,
    make_df,
    run_sql,
    values,
)
from wardlake.operators.dashboard import critical_lab_alerts
from wardlake.plans.analytics.queries import patient_summary
from wardlake.plans.catalog import equivalent_sql
from wardlake.plans.clinical import queries
from wardlake.plans.layers import AS_OF, Layers
from wardlake.sources.schemas import ENCOUNTERS, LAB_RESULTS, PATIENTS, PRESCRIPTIONS


def stay(encounter_id, admitted_at, discharged_at=None, patient_id="P"):
    return {
        "encounter_id": encounter_id,
        "patient_id": patient_id,
        "encounter_type": "Inpatient",
        "encounter_status": "Discharged",
        "encounter_date": admitted_at,
        "discharge_date": discharged_at,
    }


def test_patient_summary_does_not_double_count_charges(spark, tmp_path):
    tables = {
        PATIENTS: [{"patient_id": "P"}, {"patient_id": "new"}],
        ENCOUNTERS: [
            {
                "encounter_id": amount,
                "patient_id": "P",
                "total_charges": Decimal(amount),
            }
            for amount in ("100", "50")
        ],
        PRESCRIPTIONS: [
            {"prescription_id": record_id, "patient_id": "P"} for record_id in "ab"
        ],
        LAB_RESULTS: [
            {"lab_result_id": record_id, "patient_id": "P"} for record_id in "abc"
        ],
    }
    summary_df = patient_summary(spark, create_data_dir(tmp_path, tables))
    assert index_by_key(
        summary_df, "patient_id", "lifetime_charges", "total_lab_results"
    ) == {
        "P": (150, 3),
        "new": (None, 0),
    }


@pytest.mark.parametrize(
    "panel", ["patient_dashboard", "recent_encounters", "recent_labs"]
)
def test_panel_with_patient_ids_matches_filtered_full_result(spark, tmp_path, panel):
    data_dir = create_data_dir(tmp_path, generate_edge_case_tables(seed=2))
    query = getattr(queries, panel)
    patient_ids = ["P0", "P3", "P4", "nobody"]
    full_df = query(spark, data_dir)
    subset = query(spark, data_dir, patient_ids=patient_ids).toArrow()
    assert subset.num_rows > 0
    assert_same_rows(subset, full_df.filter(full_df.patient_id.isin(patient_ids)))
    assert query(spark, data_dir, patient_ids=[]).isEmpty()


def test_critical_lab_alerts_can_be_limited_to_most_recent(spark):
    critical = {"patient_id": "P", "abnormal_flag": "CRITICAL"}
    test_dates = [
        "2024-01-29 23:58",
        "2024-01-29 23:59",
        "2024-01-30 22:59",
        "2024-01-31 00:01",
    ]
    labs_df = make_df(
        spark, LAB_RESULTS, [{**critical, "test_date": at(ts)} for ts in test_dates]
    )
    patients_df = make_df(spark, PATIENTS, [{"patient_id": "P"}])
    assert values(critical_lab_alerts(labs_df, patients_df, AS_OF), "hours_ago") == [
        -1,
        1,
        24,
    ]
    assert values(
        critical_lab_alerts(labs_df, patients_df, AS_OF, newest=2), "hours_ago"
    ) == [-1, 1]


def test_readmission_window_excludes_discharge_time_and_includes_day_30(
    spark, tmp_path
):
    encounters = [
        stay("first", at("2023-11-28"), at("2023-12-01 10:00")),
        stay("same instant", at("2023-12-01 10:00")),
        stay("same day", at("2023-12-01 10:01")),
        stay("day 30", at("2023-12-31 23:59")),
        stay("day 31", at("2024-01-01 00:00")),
    ]
    data_dir = create_data_dir(
        tmp_path, {PATIENTS: [{"patient_id": "P"}], ENCOUNTERS: encounters}
    )
    actual = index_by_key(
        queries.readmissions(spark, data_dir), "readmit_encounter_id", "days_to_readmit"
    )
    assert actual == {"same day": 0, "day 30": 30}


def test_episodes_match_transitive_closure_of_readmission_pairs(spark, tmp_path):
    rng = random.Random(5)
    start_date = at("2020-01-01")
    stays = []
    for patient in range(150):
        span_days = rng.choice([2, 70, 400, 1500])
        for _ in range(rng.randrange(1, 25)):
            admitted_at = start_date + timedelta(
                rng.randrange(span_days), hours=rng.choice([0, 8, 23])
            )
            stay_hours = rng.choice([None, 0, 8, 15, -8, -900, 24 * rng.randrange(120)])
            discharged_at = (
                None
                if stay_hours is None
                else admitted_at + timedelta(hours=stay_hours)
            )
            stays.append(
                stay(f"E{rng.random()}", admitted_at, discharged_at, f"P{patient}")
            )
    for i in range(60):
        admitted_at = start_date + timedelta(days=31 * i)
        stays.append(
            stay(f"chain {i}", admitted_at, admitted_at + timedelta(days=1), "frequent")
        )

    data_dir = create_data_dir(tmp_path, {ENCOUNTERS: stays})
    query = queries.readmission_episodes
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, equivalent_sql(query)))


def test_identity_groups_link_patients_transitively_by_ssn_and_email(spark, tmp_path):
    # The SSNs and emails are synthetic.
    identifiers = {
        "d": ("900-11-2222", None),
        "c": ("900112222", " Ada@mail.example"),
        "b": ("900-33-4444", "ada@mail.example "),
        "a": ("900 33 4444", "unknown"),
        "x": ("000-00-0000", "unknown"),
        "y": ("000-00-0000", None),
    }
    rows = [
        {"patient_id": key, "ssn": ssn, "email": email}
        for key, (ssn, email) in identifiers.items()
    ]
    groups_df = queries.patient_identity_groups(
        spark, create_data_dir(tmp_path, {PATIENTS: rows})
    )
    assert index_by_key(groups_df, "patient_id", "person_id", "group_size") == {
        **dict.fromkeys("abcd", ("a", 4)),
        "x": ("x", 1),
        "y": ("y", 1),
    }


@pytest.fixture(params=["sample", "awkward"])
def any_folder(request, spark, sample, tmp_path):
    if request.param == "sample":
        return sample("sf0.1")
    return create_data_dir(tmp_path, generate_edge_case_tables(seed=3))


def test_distinct_patient_estimates_are_within_five_percent(spark, any_folder):
    patients_by_group = {}
    encounters_df = Layers(spark, any_folder).current(ENCOUNTERS)
    visits = values(encounters_df, "facility_id", "encounter_date", "patient_id")
    for facility, encounter_date, patient in visits:
        if None not in (facility, encounter_date, patient):
            month = encounter_date.date().replace(day=1)
            for group in (
                (facility, month),
                (facility, None),
                (None, month),
                (None, None),
            ):
                patients_by_group.setdefault(group, []).append(patient)

    estimates = values(queries.approx_unique_patients(spark, any_folder))
    assert len(estimates) == len(patients_by_group)
    for facility, month, count, estimate in estimates:
        distinct_count = len(set(patients_by_group[facility, month]))
        assert count == len(patients_by_group[facility, month])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_turnaround_estimates_are_within_one_percent_by_rank(spark, any_folder):
    turnarounds_by_group = {}
    labs_df = Layers(spark, any_folder).current(LAB_RESULTS)
    results = values(
        labs_df, "lab_facility_id", "test_code", "test_date", "result_date"
    )
    for *group, test_date, result_date in results:
        if test_date and result_date:
            start, end = (
                ts.replace(second=0, microsecond=0) for ts in (test_date, result_date)
            )
            turnarounds_by_group.setdefault(tuple(group), []).append(
                (end - start) // timedelta(minutes=1)
            )

    estimates = values(queries.approx_lab_turnaround(spark, any_folder))
    assert len(estimates) == len(turnarounds_by_group)
    for facility, code, count, *percentiles in estimates:
        turnarounds = turnarounds_by_group[facility, code]
        assert count == len(turnarounds) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate in turnarounds
            assert (
                sum(minutes < estimate for minutes in turnarounds)
                <= (quantile + 0.01) * count
            )
            assert (
                sum(minutes <= estimate for minutes in turnarounds)
                >= (quantile - 0.01) * count
            )
