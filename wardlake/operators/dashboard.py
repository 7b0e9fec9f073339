"""Clinical dashboard panels, built from the curated tables.

Patient panels are filtered to ``patient_ids``. Pass None to compute all patients in one job.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    upper,
)

from wardlake.functions import clock
from wardlake.functions.numbers import first_match
from wardlake.functions.text import patient_name
from wardlake.operators import skew
from wardlake.operators.rollups import count_per_patient, join_patient_totals
from wardlake.session import materialize

PatientIds = Sequence[str] | None

# Display label for each curated flag. Any other value defaults to "Normal".
RESULT_STATUS = {"HIGH": "Above Normal", "LOW": "Below Normal", "CRITICAL": "Critical"}

# Lab result columns included in an alert.
ALERT_DETAILS = (
    "test_name",
    "result_value",
    "result_unit",
    "reference_range",
    "test_date",
)


def in_last_day(column: str, as_of: datetime) -> Column:
    """Check whether a timestamp is in the 24 hours before ``as_of``, or later."""
    return col(column) >= clock.days_ago(as_of, 1)


def _filter_by_patients(df: DataFrame, patient_ids: PatientIds) -> DataFrame:
    patient_id = col("patient_id")
    return df.filter(
        patient_id.isNotNull() if patient_ids is None else patient_id.isin(*patient_ids)
    )


def _get_latest_records(
    df: DataFrame, timestamp_col: str, key: str, limit: int
) -> DataFrame:
    order_by = [desc_nulls_last(timestamp_col), asc(key)]
    latest = skew.top_per_group(df, ["patient_id"], order_by, limit, "recency")
    return latest.withColumn("recency", col("recency").cast("long"))


def patient_dashboard(
    patients: DataFrame,
    encounters: DataFrame,
    labs: DataFrame,
    as_of: datetime,
    patient_ids: PatientIds = None,
) -> DataFrame:
    """Build the patient page header: name, age, counts and days since the last visit."""
    visit_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("total_encounters"),
        F.max("encounter_date").alias("last_visit_date"),
    )
    totals = [visit_stats, count_per_patient(labs, "total_lab_tests")]
    count_cols = ["total_encounters", "total_lab_tests"]
    return join_patient_totals(
        _filter_by_patients(patients, patient_ids), totals, count_cols
    ).select(
        "patient_id",
        patient_name(),
        "date_of_birth",
        clock.age(as_of).alias("age"),
        "gender",
        *count_cols,
        "last_visit_date",
        clock.days_between("last_visit_date", clock.timestamp_lit(as_of)).alias(
            "days_since_last_visit"
        ),
    )


def recent_encounters(
    encounters: DataFrame, patient_ids: PatientIds = None, limit: int = 10
) -> DataFrame:
    """Return each patient's latest encounters, including scheduled ones."""
    filtered = _filter_by_patients(encounters, patient_ids)
    return _get_latest_records(
        filtered, "encounter_date", "encounter_id", limit
    ).select(
        "patient_id",
        "recency",
        "encounter_id",
        "encounter_type",
        "encounter_date",
        "chief_complaint",
        "diagnosis_code",
        "diagnosis_description",
        "status",
    )


def recent_labs(
    labs: DataFrame, patient_ids: PatientIds = None, limit: int = 20
) -> DataFrame:
    """Return each patient's latest lab results, with a display label for the flag."""
    flag = col("abnormal_flag")
    status = first_match(
        [(flag == code, label) for code, label in RESULT_STATUS.items()], "Normal"
    )
    return _get_latest_records(
        _filter_by_patients(labs, patient_ids), "test_date", "lab_result_id", limit
    ).select(
        "patient_id",
        "recency",
        "lab_result_id",
        "test_date",
        "test_name",
        "result_value",
        "result_unit",
        "reference_range",
        "abnormal_flag",
        status.alias("result_status"),
    )


def is_critical() -> Column:
    """Check whether a raw or curated lab result is flagged as critical."""
    return upper("abnormal_flag") == "CRITICAL"


def is_recent_critical(as_of: datetime) -> Column:
    """Check whether a raw or curated lab result is critical and was drawn in the last day."""
    return is_critical() & in_last_day("test_date", as_of)


def is_recent_emergency(as_of: datetime) -> Column:
    """Check whether a raw or curated encounter is an emergency visit in the last day."""
    return (upper("encounter_type") == "EMERGENCY") & in_last_day(
        "encounter_date", as_of
    )


def alerts_with_contacts(results: DataFrame, patients: DataFrame) -> DataFrame:
    """Build one alert with contact details per materialized critical result of a known patient."""
    contacts = patients.select("patient_id", patient_name(), "phone")
    if results.count() <= skew.ROWS_PER_TASK:
        alerts = contacts.join(broadcast(results), "patient_id")
    else:
        alerts = skew.salted_join(results, contacts, ["patient_id"])
    alert_level = lit("CRITICAL").alias("alert_level")
    return alerts.select(
        "lab_result_id", *contacts.columns, *ALERT_DETAILS, alert_level
    )


def critical_lab_alerts(
    labs: DataFrame, patients: DataFrame, as_of: datetime, newest: int | None = None
) -> DataFrame:
    """Return alerts for critical results drawn in the last 24 hours.

    If ``newest`` is set, return only that many of the most recent alerts.
    """
    critical_labs = labs.filter(is_recent_critical(as_of))
    results = materialize(
        critical_labs.select("lab_result_id", "patient_id", *ALERT_DETAILS)
    )
    alerts = alerts_with_contacts(results, patients)
    if newest is not None:
        alerts = alerts.orderBy(desc("test_date"), "lab_result_id").limit(newest)
    *detail_cols, level_col = alerts.columns
    hours_ago = clock.hours_between("test_date", clock.timestamp_lit(as_of))
    return alerts.select(*detail_cols, hours_ago.alias("hours_ago"), level_col)


def ed_census(encounters: DataFrame, as_of: datetime) -> DataFrame:
    """Compute hourly ED visits, distinct patients and mean length of stay for the last day."""
    stay_minutes = clock.minutes_between("encounter_date", "discharge_date")
    return (
        encounters.filter(is_recent_emergency(as_of))
        .groupBy(clock.hour_start("encounter_date").alias("census_hour"))
        .agg(
            count("*").alias("ed_visits"),
            count_distinct("patient_id").alias("unique_patients"),
            avg(stay_minutes).alias("avg_length_of_stay_minutes"),
        )
    )
