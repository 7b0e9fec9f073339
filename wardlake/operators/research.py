"""De-identified research tables, built from the curated tables excluding soft-deleted rows.

IDs are replaced with keyed pseudonyms, and dates with day offsets from the column's earliest date.
This reduces re-identification risk, which ``reidentification_risk`` measures, but does not by
itself make a release legally compliant.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    substring,
    to_date,
    when,
    year,
)

from wardlake.functions import clock
from wardlake.functions.identifiers import REDACTED, redact
from wardlake.functions.masks import MASKED_SSN
from wardlake.functions.numbers import percent
from wardlake.functions.text import pseudonymize
from wardlake.operators.combine import union_with_label
from wardlake.operators.rollups import count_per_patient, join_patient_totals
from wardlake.session import materialize
from wardlake.sources.schemas import LIFECYCLE_COLUMNS

# Ages at or above this cap are rare, so they are top-coded into a single group.
AGE_CAP = 90
CAPPED_AGE_GROUP = f"{AGE_CAP}+"

REDACTED_ADDRESS = "*** REDACTED ***"

# The states in which the trial recruits.
TRIAL_STATES = ("NY", "NJ", "CT")


def _exclude_soft_deleted(df: DataFrame) -> DataFrame:
    return df.filter(isnull("deleted_at"))


def _materialize_with_anchor_dates(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, list[Column]]:
    """Materialize non-deleted rows and find the earliest date in each of ``columns`` in one pass.

    Deriving current rows from their log is expensive and would otherwise be repeated per column.
    """
    active_df = materialize(_exclude_soft_deleted(df))
    min_dates = active_df.agg(*(to_date(F.min(column)) for column in columns)).first()
    return active_df, [lit(min_date).cast("date") for min_date in min_dates]


def _redact_column(column: str) -> Column:
    return when(isnotnull(column), REDACTED).alias(f"{column}_redacted")


def _demographics(as_of: datetime, secret_key: str, strict: bool) -> dict[str, Column]:
    """Return the de-identified demographic expressions for a release, keyed by column name."""
    age = clock.age(as_of)
    birth_year = year("date_of_birth").cast("long")
    return {
        "patient_hash_id": pseudonymize("patient_id", secret_key),
        "birth_year": when(age < AGE_CAP, birth_year) if strict else birth_year,
        "age_group": when(age >= AGE_CAP, CAPPED_AGE_GROUP).otherwise(
            age.cast("string")
        ),
        "city": lit(None).cast("string") if strict else col("city"),
        "zip3": concat(substring("zip_code", 1, 3), lit("**")),
    }


def deidentify_patients(
    patients: DataFrame, as_of: datetime, secret_key: str, strict: bool = False
) -> DataFrame:
    """Remove direct identifiers from patients and generalize their age and ZIP code.

    ``strict`` also suppresses the city and, for the top-coded age group, the birth year.
    """
    deidentified_df = patients.withColumns(
        _demographics(as_of, secret_key, strict)
    ).select(
        "patient_hash_id",
        _redact_column("first_name"),
        _redact_column("last_name"),
        "birth_year",
        "age_group",
        "gender",
        lit(MASKED_SSN).alias("ssn_redacted"),
        _redact_column("email"),
        _redact_column("phone"),
        lit(REDACTED_ADDRESS).alias("address_redacted"),
        "city",
        "state",
        "zip3",
        *LIFECYCLE_COLUMNS,
    )
    active_df, (created_anchor, updated_anchor) = _materialize_with_anchor_dates(
        deidentified_df, "created_at", "updated_at"
    )
    day_offsets = {
        "days_since_cohort_start": clock.days_between(created_anchor, "created_at"),
        "days_since_last_update": clock.days_between(updated_anchor, "updated_at"),
    }
    return active_df.withColumns(day_offsets).drop(*LIFECYCLE_COLUMNS)


def deidentify_encounters(encounters: DataFrame, secret_key: str) -> DataFrame:
    """De-identify encounters and redact complaints. Visit and discharge share one anchor date."""
    active_df, (anchor_date,) = _materialize_with_anchor_dates(
        encounters, "encounter_date"
    )
    return active_df.select(
        pseudonymize("encounter_id", secret_key).alias("encounter_hash_id"),
        pseudonymize("patient_id", secret_key).alias("patient_hash_id"),
        "encounter_type",
        clock.days_between(anchor_date, "encounter_date").alias(
            "days_since_cohort_start"
        ),
        pseudonymize("provider_id", secret_key).alias("provider_hash_id"),
        pseudonymize("facility_id", secret_key).alias("facility_hash_id"),
        redact("chief_complaint").alias("chief_complaint_redacted"),
        "diagnosis_code",
        "diagnosis_description",
        clock.days_between(anchor_date, "discharge_date").alias("days_to_discharge"),
        "status",
    )


def deidentify_labs(labs: DataFrame, secret_key: str) -> DataFrame:
    """De-identify lab results, leaving the test details and result values unchanged."""
    active_df, (anchor_date,) = _materialize_with_anchor_dates(labs, "test_date")
    return active_df.select(
        pseudonymize("lab_result_id", secret_key).alias("lab_result_hash_id"),
        pseudonymize("encounter_id", secret_key).alias("encounter_hash_id"),
        pseudonymize("patient_id", secret_key).alias("patient_hash_id"),
        "test_code",
        "test_name",
        "result_value",
        "result_unit",
        "reference_range",
        "abnormal_flag",
        clock.days_between(anchor_date, "test_date").alias("days_since_cohort_start"),
        clock.days_between("test_date", "result_date").alias("days_to_result"),
        pseudonymize("provider_id", secret_key).alias("provider_hash_id"),
    )


def research_cohort(
    patients: DataFrame, encounters: DataFrame, labs: DataFrame
) -> DataFrame:
    """Build one row per patient, with encounter and lab totals, from the de-identified tables."""
    encounter_stats = _aggregate_encounters(
        encounters, "patient_hash_id", col("days_since_cohort_start")
    )
    lab_counts = count_per_patient(labs, "total_lab_tests", "patient_hash_id")
    return _build_cohort(patients, [encounter_stats, lab_counts])


def build_cohort_from_curated(
    patients: DataFrame,
    encounters: DataFrame,
    labs: DataFrame,
    as_of: datetime,
    secret_key: str,
) -> DataFrame:
    """Build the strict ``research_cohort`` directly from the curated tables, reading each once.

    Aggregating first means IDs are hashed per patient rather than per record, and the anchor date
    is computed from each patient's first encounter date.
    """
    encounter_stats = materialize(
        _aggregate_encounters(
            _exclude_soft_deleted(encounters), "patient_id", col("encounter_date")
        )
    )
    anchor_date = encounter_stats.agg(F.min("first_encounter_day")).scalar()
    day_columns = ("first_encounter_day", "last_encounter_day")
    aggregate_dfs = [
        aggregate_df.withColumn(
            "patient_hash_id", pseudonymize("patient_id", secret_key)
        ).drop("patient_id")
        for aggregate_df in (
            encounter_stats.withColumns(
                {
                    column: clock.days_between(anchor_date, column)
                    for column in day_columns
                }
            ),
            count_per_patient(_exclude_soft_deleted(labs), "total_lab_tests"),
        )
    ]
    return _build_cohort(
        _exclude_soft_deleted(patients).withColumns(
            _demographics(as_of, secret_key, strict=True)
        ),
        aggregate_dfs,
    )


def _aggregate_encounters(
    encounters: DataFrame, patient_key: str, encounter_day: Column
) -> DataFrame:
    return encounters.groupBy(patient_key).agg(
        count("*").alias("total_encounters"),
        F.min(encounter_day).alias("first_encounter_day"),
        F.max(encounter_day).alias("last_encounter_day"),
    )


def _build_cohort(patients: DataFrame, aggregate_dfs: Sequence[DataFrame]) -> DataFrame:
    patient_columns = [
        "patient_hash_id",
        "birth_year",
        "age_group",
        "gender",
        "city",
        "state",
        "zip3",
    ]
    count_columns = ["total_encounters", "total_lab_tests"]
    return join_patient_totals(
        patients, aggregate_dfs, count_columns, "patient_hash_id"
    ).select(
        *patient_columns, *count_columns, "first_encounter_day", "last_encounter_day"
    )


def trial_cohort(
    cohort: DataFrame,
    min_age: int = 45,
    states: Sequence[str] = TRIAL_STATES,
    min_encounters: int = 5,
    limit: int = 500,
) -> DataFrame:
    """Filter patients by age, state and encounter count, and keep those with the most lab tests."""
    age_group = col("age_group")
    age = when(age_group == CAPPED_AGE_GROUP, AGE_CAP).otherwise(
        age_group.try_cast("int")
    )
    return (
        cohort.filter((age >= min_age) & col("state").isin(*states))
        .filter(col("total_encounters") >= min_encounters)
        .drop("birth_year", "city", "zip3")
        .orderBy(desc("total_lab_tests"), "patient_hash_id")
        .limit(limit)
    )


def reidentification_risk(patients: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the distribution of k-anonymity equivalence class sizes for curated patients.

    An equivalence class is the set of patients who share all quasi-identifiers in the standard or
    strict release. The window runs over distinct class sizes, at most sqrt(2n) for n patients.
    """
    birth_year = col("born")
    standard_classes = (
        _exclude_soft_deleted(patients)
        .groupBy(
            year("date_of_birth").alias("born"),
            "gender",
            "city",
            "state",
            substring("zip_code", 1, 3).alias("zip3"),
        )
        .agg(count("*").alias("class_size"))
    )
    min_birth_year = as_of.year - AGE_CAP
    clamped_birth_year = when(birth_year < min_birth_year, min_birth_year).otherwise(
        birth_year
    )
    strict_classes = standard_classes.groupBy(
        clamped_birth_year.alias("born"), "gender", "state", "zip3"
    ).agg(F.sum("class_size").alias("class_size"))
    window = Window.partitionBy("release_mode")
    patient_count = F.sum("patient_count")
    cumulative_pct = percent(
        patient_count.over(window.orderBy("class_size")), patient_count.over(window)
    )
    return (
        union_with_label(
            {"standard": standard_classes, "strict": strict_classes}, "release_mode"
        )
        .groupBy("release_mode", "class_size")
        .agg(
            count("*").alias("class_count"), F.sum("class_size").alias("patient_count")
        )
        .withColumn("cumulative_pct", cumulative_pct)
    )
