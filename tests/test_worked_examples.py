"""Report tests on small edge-case datasets, with manually calculated expected results."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.support import at, index_by_key, make_cdc_record, create_data_dir, values
from wardlake.plans.catalog import all_queries
from wardlake.plans.layers import AS_OF
from wardlake.sources.schemas import (
    ENCOUNTERS,
    LAB_RESULTS,
    METERING,
    PATIENTS,
    POLICY_LOG,
    PRESCRIPTIONS,
    QUERY_HISTORY,
    REFRESH_LOG,
    VITAL_SIGNS,
    Entity,
)


def table(source, columns, *rows):
    """Build source records, parsing time and decimal strings and generating missing entity keys."""
    parsers = {"timestamp_ntz": at, "date": date.fromisoformat, "decimal": Decimal}

    def parse_value(name, value):
        parse = parsers.get(source.columns[name].partition("(")[0])
        return parse(value) if parse and value is not None else value

    column_names = columns.split()
    records = [
        dict(zip(column_names, map(parse_value, column_names, row))) for row in rows
    ]
    if isinstance(source, Entity):
        records = [{source.key: str(i), **row} for i, row in enumerate(records)]
    return {source: records}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *tables):
        rows_by_source = {
            source: rows for mapping in tables for source, rows in mapping.items()
        }
        return all_queries()[name](spark, create_data_dir(tmp_path, rows_by_source))

    return run_report


def test_patient_360(report):
    result = report(
        "patient_360",
        table(
            PATIENTS,
            "patient_id first_name date_of_birth",
            ("A", " ada ", "1959-12-31"),
            ("B",),
        ),
        table(
            ENCOUNTERS,
            "patient_id encounter_date total_charges",
            ("A", "2023-01-30", "10.50"),
            ("A", "2023-01-29 23:59", "10.50"),
            ("A", None, None),
        ),
        table(LAB_RESULTS, "patient_id abnormal_flag", ("A", "H"), ("A", "HIGH")),
        table(
            VITAL_SIGNS,
            "patient_id blood_pressure_systolic",
            ("A", 0),
            ("A", 121),
            ("A", None),
        ),
    )
    columns = "first_name age_group total_encounters encounters_last_year lifetime_total_charges"
    columns += " abnormal_lab_tests avg_systolic_bp"
    assert index_by_key(result, "patient_id", *columns.split()) == {
        "A": ("ADA", "Senior", 3, 1, 21, 1, 60.5),
        "B": (None, None, 0, 0, None, 0, None),
    }


def test_high_risk_patients(report):
    result = report(
        "high_risk_patients",
        table(
            PATIENTS,
            "patient_id",
            ("limit",),
            ("labs",),
            ("upper",),
            ("lower",),
            ("mass",),
        ),
        table(
            LAB_RESULTS,
            "patient_id abnormal_flag",
            *[("limit", "L")] * 4,
            *[("labs", "A")] * 5,
        ),
        table(
            VITAL_SIGNS,
            "patient_id blood_pressure_systolic blood_pressure_diastolic bmi",
            ("limit", 140, 90, "30.00"),
            *[
                ("upper", 140),
                ("upper", 141),
                ("lower", None, 91),
                ("mass", None, None, "30.01"),
            ],
        ),
    )
    assert values(result, "patient_id") == ["labs", "lower", "mass", "upper"]


def test_monthly_encounter_metrics(report):
    encounters = table(
        ENCOUNTERS,
        "encounter_type encounter_date patient_id admission_date discharge_date total_charges",
        ("X", "2023-04-01", "A", "2023-04-01 23:50", "2023-04-05 00:10", "3.00"),
        ("X", "2023-04-30", "A", "2023-04-30", "2023-04-29", "-1.00"),
        ("X", "2023-04-15"),
        ("x", None, "B"),
    )
    assert values(report("monthly_encounter_metrics", encounters)) == [
        (None, None, None, "x", 1, 1, None, None, None),
        (2023, 2, 4, "X", 3, 1, 1.5, 2, 1.0),
    ]


def test_top_medications(report):
    prescriptions = table(
        PRESCRIPTIONS,
        "medication_name status patient_id start_date end_date",
        (" zed ", "ACTIVE", "A", "2024-01-01", "2024-01-11"),
        ("ZED", "ACTIVE", "A", "2024-01-04", "2024-01-01"),
        ("ZED", "active", "B"),
        (None, "ACTIVE"),
        *[(f"M{i:03d}", "ACTIVE") for i in range(100)],
    )
    assert values(report("top_medications", prescriptions)) == [
        *[(f"M{i:03d}", None, 0, 1, None) for i in range(99)],
        ("ZED", None, 1, 2, 3.5),
    ]


def test_ed_census(report):
    encounters = table(
        ENCOUNTERS,
        "encounter_id encounter_type encounter_date patient_id discharge_date",
        ("a", "Emergency", "2024-01-30 10:00:59", "A", "2024-01-30 10:31:00"),
        ("b", "EMERGENCY", "2024-01-30 10:59", "A", "2024-01-30 10:49"),
        ("c", "EMERGENCY", "2024-01-29 23:59"),
        ("d", "EMERGENCY", "2024-01-29 23:58:59"),
        ("e", "EMERGENCY ", "2024-01-30 10:00"),
        ("retyped", "EMERGENCY", "2024-01-30 10:00"),
        ("retyped", "INPATIENT", "2024-01-30 10:00"),
    )
    assert values(report("ed_census", encounters)) == [
        (at("2024-01-29 23:00"), 1, 0, None),
        (at("2024-01-30 10:00"), 2, 1, 10.5),
    ]


def test_diabetes_cohort(report):
    result = report(
        "diabetes_cohort",
        table(PATIENTS, "patient_id", ("A",), ("B",)),
        table(
            ENCOUNTERS,
            "encounter_id patient_id primary_diagnosis_code encounter_date",
            ("edge", "A", "E11.9", "2022-01-30"),
            ("no labs", "A", "E11", "2023-05-05"),
            ("old", "A", "E11.9", "2022-01-29 23:59"),
            ("on target", "B", "E11.9", "2023-01-01"),
            ("lower case", "B", "e11.9", "2023-01-01"),
        ),
        table(
            LAB_RESULTS,
            "test_code patient_id encounter_id result_value",
            *[
                ("HBA1C", "B", "edge", value)
                for value in (" 7.5 ", "0.8e1", "7d", "NaN", "<5")
            ],
            *[
                ("HBA1C", "B", encounter_id, "12")
                for encounter_id in ("old", "lower case")
            ],
            ("HBA1C", "B", "on target", "7.0"),
        ),
    )
    columns = ("patient_id", "encounter_count", "avg_hba1c", "last_visit")
    assert values(result, *columns) == [("A", 2, 7.75, at("2023-05-05"))]


def test_hba1c_trend(report):
    result = report(
        "hba1c_trend",
        table(PATIENTS, "patient_id", ("A",), ("one day",)),
        table(
            ENCOUNTERS,
            "patient_id primary_diagnosis_code",
            ("A", "E11"),
            ("one day", "E11"),
        ),
        table(
            LAB_RESULTS,
            "patient_id test_date result_value test_code",
            ("A", "2023-01-01 23:00", "7", "HBA1C"),
            ("A", "2023-03-15 01:00", "8", "HBA1C"),
            ("A", None, "12", "HBA1C"),
            ("one day", "2023-01-01 01:00", "7", "HBA1C"),
            ("one day", "2023-01-01 23:00", "9", "HBA1C"),
        ),
    )
    columns = (
        "patient_id",
        "reading_count",
        "first_hba1c",
        "last_hba1c",
        "slope_per_year",
    )
    assert values(result, *columns) == [("A", 2, 7, 8, approx(365 / 73))]


def test_disease_prevalence(report):
    result = report(
        "disease_prevalence",
        table(
            PATIENTS,
            "patient_id date_of_birth deleted_at",
            *[
                ("18", "2006-12-31"),
                ("44", "1980-01-01"),
                ("45", "1979-12-31"),
                ("undated",),
            ],
            ("hidden", "1990-01-01", "2024-01-01"),
        ),
        table(
            ENCOUNTERS,
            "patient_id primary_diagnosis_code deleted_at",
            *[
                ("18", "E11.9"),
                ("18", "E11.65"),
                ("18", "I10"),
                ("44", "j44"),
                ("hidden", "E11"),
            ],
            ("45", "J44.9", "2024-01-01"),
        ),
    )
    assert values(result) == [
        (None, None, 1, 0, 0, 0, 0),
        ("18-44", None, 2, 1, 1, 0, 50),
        ("45-64", None, 1, 0, 0, 1, 0),
    ]


def test_provider_performance(report):
    encounters = table(
        ENCOUNTERS,
        "provider_id encounter_date patient_id encounter_status discharge_date",
        ("D", "2023-10-30 00:00:50", "A", "Admitted", "2023-10-30 01:00:10"),
        ("D", "2024-02-20", "A", "ADMITTED "),
        *[("D", "2024-01-01"), ("D", "2024-01-01", "B")],
        *[("D", "2023-10-29 23:59", "C"), (None, "2024-01-01", "C")],
    )
    assert values(report("provider_performance", encounters)) == [
        ("D", 2, 4, 60, 1, 25)
    ]


def test_lab_turnaround(report):
    collected_at = "2024-01-01 10:59"
    labs = table(
        LAB_RESULTS,
        "test_name test_date result_date",
        *[("T", collected_at, "2024-01-01 11:01")] * 50,
        *[("T", collected_at, "2024-01-02 10:00")] * 45,
        *[("T", collected_at, "2024-01-03 06:00")] * 5,
        *[("rare", collected_at, collected_at)] * 99,
        ("rare", collected_at, None),
    )
    expected = ("T", 100, (50 + 45 * 24 + 5 * 44) / 100, 12.5, approx(25), 5, 5)
    assert values(report("lab_turnaround", labs)) == [expected]


def test_trial_cohort(report):
    ids = ("A", "young", "elsewhere", "seldom")
    result = report(
        "trial_cohort",
        table(
            PATIENTS,
            "patient_id date_of_birth state",
            ("A", "1934-12-31", "NY"),
            ("young", "1980-01-01", "NJ"),
            ("elsewhere", "1950-01-01", "ny"),
            ("seldom", "1950-01-01", "CT"),
        ),
        table(
            ENCOUNTERS,
            "patient_id encounter_date deleted_at",
            *[
                (pid, f"2020-01-1{day}")
                for pid in ids
                for day in range(4 + (pid != "seldom"))
            ],
            *[(None, "2020-01-01 23:00"), ("seldom", "2010-01-01", "2020-01-01")],
        ),
    )
    pseudonym = hashlib.sha256(b"demo-keyA").hexdigest()
    assert values(result) == [(pseudonym, "90+", None, "NY", 5, 0, 9, 13)]


def test_reidentification_risk(report):
    patients = table(
        PATIENTS,
        "date_of_birth city zip_code",
        *[
            ("1901-01-01", "a", "10001"),
            ("1934-06-01", "b", "10099"),
            ("1935-01-01", "a", "10001"),
        ],
        *[(None, None, None)] * 2,
    )
    assert values(report("reidentification_risk", patients)) == [
        ("standard", 1, 3, 3, 60),
        ("standard", 2, 1, 2, 100),
        ("strict", 1, 1, 1, 20),
        ("strict", 2, 2, 4, 100),
    ]


def test_daily_cost_summary(report):
    metering = table(
        METERING,
        "warehouse_name start_time credits_used credits_used_compute bytes_scanned",
        *[("W", "2023-12-31", "30.25", "30", 2**29)] * 2,
        ("W", "2023-12-30 23:59", "9"),
    )
    expected = (date(2023, 12, 31), "W", None, 60.5, 60, None, 2, 1, 121, 100, 121)
    assert values(report("daily_cost_summary", metering)) == [expected]


def test_cost_spikes(report):
    credits_by_warehouse = {"spiking": (1, 1, 1, 5), "just twice": (1, 1, 4)}
    rows = [
        (warehouse, f"2024-01-2{day}", credits_used)
        for warehouse, daily_credits in credits_by_warehouse.items()
        for day, credits_used in enumerate(daily_credits)
    ]
    result = report(
        "cost_spikes", table(METERING, "warehouse_name start_time credits_used", *rows)
    )
    columns = ("warehouse_name", "credits", "cost_usd", "avg_credits", "z_score")
    assert values(result, *columns) == [("spiking", 5, 15, 2, approx(1.5))]


def test_expensive_queries(report):
    history = table(
        QUERY_HISTORY,
        "query_id start_time total_elapsed_time warehouse_name warehouse_size query_text",
        ("priced", "2024-01-23", 1_800_000, "W", "LARGE", "🙂" * 201),
        ("misspelt", "2024-01-30", 60_001, "W", "X-Small"),
        ("brief", "2024-01-30", 60_000, "W", "LARGE"),
        ("old", "2024-01-22 23:59", 90_000, "W", "LARGE"),
        ("nowhere", "2024-01-30", 90_000),
    )
    result = report("expensive_queries", history)
    assert index_by_key(result, "query_id", "estimated_cost_usd", "query_preview") == {
        "priced": (8, "🙂" * 200),
        "misspelt": (0, None),
    }


def test_broken_references(report):
    result = report(
        "broken_references",
        table(PATIENTS, "patient_id _cdc_operation", ("A",), ("B",), ("B", "DELETE")),
        table(
            ENCOUNTERS, "encounter_id patient_id", ("of A", "A"), ("of nobody", None)
        ),
        table(
            LAB_RESULTS,
            "patient_id encounter_id",
            *[("A", "of A"), ("B", "of A"), (None, "of A")],
            *[("A", "of nobody"), ("a", "lost"), ("A",)],
        ),
    )
    assert result.count() == 7
    assert values(result.filter("row_count > 0")) == [
        ("encounter_changes", "patient_id", 2, 1, 0, 0),
        ("lab_result_changes", "encounter_id", 6, 1, 1, 1),
        ("lab_result_changes", "patient_id", 6, 1, 2, 0),
    ]


def test_cdc_capture_lag(report):
    update_times = [AS_OF - timedelta(seconds=lag) for lag in (300, 299.5, -0.5, 1)]
    updates = [make_cdc_record("UPDATE", AS_OF, updated_at=ts) for ts in update_times]
    rows = [
        {"patient_id": "A", **row}
        for row in [*updates, updates[0], make_cdc_record("DELETE", AS_OF)]
    ]
    expected = ("patient_changes", date(2024, 1, 1), 4, 150, 300, 1, 75)
    assert values(report("cdc_capture_lag", {PATIENTS: rows})) == [expected]


def test_table_freshness(report):
    refresh_log = table(
        REFRESH_LOG,
        "table_schema table_name last_refresh_time target_lag",
        ("S", "fresh", "2024-01-30 23:29:00", "1 Hour"),
        ("S", "fresh", "2024-01-30 20:00:00", "5 MINUTES"),
        *[("S", "stale", "2024-01-30 23:28:59", "DOWNSTREAM")] * 2,
    )
    columns = ("table_name", "next_refresh_time", "minutes_since_refresh", "freshness")
    assert index_by_key(report("table_freshness", refresh_log), *columns) == {
        "fresh": (at("2024-01-31 00:29"), 30, "FRESH"),
        "stale": (None, 31, "STALE"),
    }


def test_protected_access_by_user(report):
    result = report(
        "protected_access_by_user",
        table(
            POLICY_LOG,
            "object_name query_id policy_log_time",
            *[("T", "a", "2023-12-31 23:59")] * 2,
            *[("T", "b", "2024-01-05"), ("T", "old", "2023-12-31 23:58")],
            ("T", None, "2024-01-05"),
        ),
        table(
            QUERY_HISTORY,
            "user_name query_id start_time execution_status rows_produced",
            *[("U", "a", "2023-12-31", "SUCCESS", 7), ("U", "b", "2024-01-05")],
            ("U", "old", "2023-12-30"),
        ),
    )
    assert values(result) == [
        ("U", None, "T", 2, 1, 7, at("2023-12-31"), at("2024-01-05"))
    ]


def test_compliance_report(report):
    # The SSN and email address are synthetic test data.
    result = report(
        "compliance_report",
        table(
            POLICY_LOG,
            "policy_name policy_kind",
            *[(name, "MASKING_POLICY") for name in "abcc"],
            ("d", "ROW_ACCESS_POLICY"),
        ),
        table(
            QUERY_HISTORY,
            "database_name start_time query_text",
            ("CLINICAL_DB", "2023-11-01 23:59", "WHERE ssn = '900-11-2222'"),
        ),
        table(
            PATIENTS, "patient_id email", ("A", "ada@mail.example"), ("A", "withheld")
        ),
    )
    assert values(result.filter("status = 'NON-COMPLIANT'"), "category") == [
        "Data Masking",
        "Database Security",
    ]
    assert result.filter("status = 'COMPLIANT'").count() == 3


def test_tagged_access_review(report):
    cutoff = "2023-11-01 23:59"
    scientist_role = "CLINICAL_DATA_SCIENTIST"
    history = table(
        QUERY_HISTORY,
        "start_time database_name schema_name role_name execution_status rows_produced",
        (cutoff, "CLINICAL_DB", "RAW_DATA", scientist_role, "SUCCESS", 3),
        (cutoff, "CLINICAL_DB", "RAW_DATA", scientist_role, "FAIL", 4),
        ("2023-11-01 23:58", "CLINICAL_DB", "STAGING", scientist_role),
        *[
            (cutoff, "CLINICAL_DB", schema, scientist_role)
            for schema in ("ANALYTICS", None)
        ],
        (cutoff, None, "STAGING", scientist_role),
    )
    result = report("tagged_access_review", history)
    assert values(
        result.drop("database_name", "user_name", "role_name", "last_access")
    ) == [
        (None, "PHI", "HIPAA", "DATABASE", 1, 0, 0, False),
        ("ANALYTICS", "CONFIDENTIAL", "HIPAA", "SCHEMA", 1, 0, 0, False),
        ("RAW_DATA", "PHI", "HIPAA", "SCHEMA", 2, 1, 7, True),
        ("STAGING", None, None, None, 1, 0, 0, False),
    ]
