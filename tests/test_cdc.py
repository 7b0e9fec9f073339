"""Tests for reconstructing state from CDC logs and cleaning the resulting records."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, to_date

from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_cdc_record,
    make_df,
    values,
)
from wardlake.operators import cdc, curated, staging
from wardlake.operators.facts import FACTS
from wardlake.plans.layers import AS_OF
from wardlake.sources.schemas import ENCOUNTERS, LAB_RESULTS, PATIENTS, VITAL_SIGNS

CHANGE_LOG = [
    make_cdc_record("INSERT", "2024-01-01", patient_id="deleted", city="first"),
    make_cdc_record("DELETE", "2024-01-03", patient_id="deleted"),
    make_cdc_record("UPDATE", "2024-01-02", patient_id="deleted", city="late"),
    make_cdc_record("DELETE", "2024-01-01", patient_id="revived"),
    make_cdc_record("INSERT", "2024-01-02", patient_id="revived", city="again"),
    make_cdc_record("UPDATE", "2024-01-05", patient_id="tied", city="late"),
    make_cdc_record("UPDATE", "2024-01-05", patient_id="tied", city=None),
]


def test_current_state_uses_latest_change_regardless_of_input_order(spark):
    for rows in (CHANGE_LOG, CHANGE_LOG[::-1] + CHANGE_LOG):
        current_df = cdc.cdc_current_state(
            make_df(spark, PATIENTS, rows), ["patient_id"]
        )
        assert index_by_key(current_df, "patient_id", "city") == {
            "revived": "again",
            "tied": None,
        }


def test_filter_excludes_superseded_versions(spark):
    predicate = col("city").isin("late", "again")
    current_df = cdc.filter_current_state(
        make_df(spark, PATIENTS, CHANGE_LOG), ["patient_id"], predicate
    )
    assert values(current_df, "patient_id") == ["revived"]


def test_delete_closes_version_without_creating_a_new_one(spark):
    history_df = cdc.build_record_history(
        make_df(spark, PATIENTS, CHANGE_LOG + CHANGE_LOG), "patient_id"
    )
    assert values(history_df, "patient_id", "version", "valid_to", "is_current") == [
        ("deleted", 1, at("2024-01-02"), False),
        ("deleted", 2, at("2024-01-03"), False),
        ("revived", 1, None, True),
        ("tied", 1, at("2024-01-05"), False),
        ("tied", 2, None, True),
    ]


def test_as_of_states_match_current_state_at_each_cutoff(spark):
    cutoffs = [at(f"2024-01-0{day}") for day in (9, 1, 2, 4, 5)]
    states_df = cdc.get_states_as_of(
        make_df(spark, PATIENTS, CHANGE_LOG), "patient_id", cutoffs, "moment"
    )
    for cutoff in cutoffs:
        cdc_df = make_df(
            spark,
            PATIENTS,
            [row for row in CHANGE_LOG if row["_cdc_timestamp"] <= cutoff],
        )
        assert_same_rows(
            states_df.filter(to_date("moment") == cutoff.date()).drop("moment"),
            cdc.cdc_current_state(cdc_df, ["patient_id"]).select(
                *PATIENTS.record_columns
            ),
        )


def test_staging_trims_only_spaces_and_uses_unicode_uppercasing(spark):
    # The SSNs are synthetic.
    rows = [
        {
            "patient_id": "1",
            "last_name": " straße\t ",
            "state": " ny",
            "ssn": "900456789",
        },
        {"patient_id": "2", "last_name": "", "ssn": "12"},
        {"patient_id": "3"},
        make_cdc_record("DELETE", patient_id="4"),
    ]
    staged_df = staging.stage_patients(make_df(spark, PATIENTS, rows), AS_OF)
    assert "ssn" not in staged_df.columns
    assert index_by_key(
        staged_df, "patient_id", "last_name", "state", "ssn_masked"
    ) == {
        "1": ("STRASSE\t", " NY", "***-**-6789"),
        "2": ("", None, "***-**-12"),
        "3": (None, None, None),
    }


def test_stay_spanning_midnight_counts_as_one_day(spark):
    stay = {
        "admission_date": at("2024-01-06 23:50"),
        "discharge_date": at("2024-01-07 00:10"),
    }
    cdc_df = make_df(spark, ENCOUNTERS, [{"encounter_date": at("2024-01-07"), **stay}])
    fact_df = FACTS[ENCOUNTERS].from_log(cdc_df, AS_OF)
    assert values(fact_df, "length_of_stay_days", "encounter_day_of_week") == [(1, 0)]


def test_age_uses_birth_year_only(spark):
    cdc_df = make_df(
        spark, PATIENTS, [{"patient_id": "1", "date_of_birth": date(2006, 12, 31)}, {}]
    )
    fact_df = FACTS[PATIENTS].from_log(cdc_df, AS_OF)
    assert values(fact_df, "current_age", "age_group") == [(None, None), (18, "Adult")]


def test_vital_sign_thresholds(spark):
    cases = {
        (140, 50, "38.0", "24.95"): ("HYPERTENSIVE", "NORMAL", "Normal"),
        (139, 89, "38.1", "29.95"): ("NORMAL", "FEVER", "Overweight"),
        (89, 70, "36.0", "30.00"): ("HYPOTENSIVE", "NORMAL", "Obese"),
        (None, 90, "35.9", "18.49"): ("HYPERTENSIVE", "HYPOTHERMIA", "Underweight"),
        (None, None, None, None): ("NORMAL", "NORMAL", None),
    }
    rows = [
        {
            "vital_sign_id": str(case),
            "blood_pressure_systolic": case[0],
            "blood_pressure_diastolic": case[1],
            "temperature": case[2] and Decimal(case[2]),
            "bmi": case[3] and Decimal(case[3]),
        }
        for case in cases
    ]
    fact_df = FACTS[VITAL_SIGNS].from_log(make_df(spark, VITAL_SIGNS, rows), AS_OF)
    actual = index_by_key(
        fact_df, "vital_sign_id", "bp_status", "temp_status", "bmi_category"
    )
    assert actual == {str(case): expected for case, expected in cases.items()}


def test_lab_abnormal_flags_are_configurable(spark):
    rows = [{"lab_result_id": flag, "abnormal_flag": flag} for flag in ("A", "HIGH")]
    cdc_df = make_df(spark, LAB_RESULTS, rows)
    staged_df = staging.stage_lab_results(cdc_df, AS_OF, abnormal_flags=["HIGH"])
    assert index_by_key(staged_df, "lab_result_id", "is_abnormal") == {
        "A": False,
        "HIGH": True,
    }
    remapped_df = curated.curated_lab_results(cdc_df, {"A": "CRITICAL"})
    assert values(remapped_df, "abnormal_flag") == ["CRITICAL", "HIGH"]
