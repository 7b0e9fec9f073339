"""Population health analytics on the curated tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    max_by,
    min_by,
    regr_slope,
    struct,
    substring,
    when,
)

from wardlake.functions import clinical, clock
from wardlake.functions.numbers import percent
from wardlake.functions.text import parse_finite_number, patient_name

CONDITIONS = {
    "diabetes": clinical.DIABETES,
    "hypertension": clinical.HYPERTENSION,
    "copd": clinical.COPD,
}

# Fitted slopes below this magnitude are floating-point noise and are treated as zero.
_FLAT_SLOPE_TOLERANCE = 1e-9


def _hba1c_readings(labs: DataFrame) -> DataFrame:
    hba1c_labs = labs.filter(col("test_code") == clinical.HBA1C)
    return hba1c_labs.withColumn("hba1c", parse_finite_number("result_value")).dropna(
        subset="hba1c"
    )


def diabetes_cohort(
    patients: DataFrame,
    encounters: DataFrame,
    labs: DataFrame,
    as_of: datetime,
    target_hba1c: float = 7.0,
    limit: int = 100,
) -> DataFrame:
    """Return the type 2 diabetes patients whose two-year mean HbA1c is furthest above target.

    Results are attributed to the encounter's patient, ignoring the lab row's ``patient_id``.
    """
    hba1c_per_encounter = (
        _hba1c_readings(labs)
        .groupBy("encounter_id")
        .agg(F.sum("hba1c").alias("hba1c_sum"), count("*").alias("readings"))
    )
    uncontrolled_patients = (
        encounters.filter(clinical.diagnosed_with(clinical.DIABETES))
        .filter(col("encounter_date") >= clock.midnight(as_of, months_back=24))
        .join(hba1c_per_encounter, "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            count("*").alias("encounter_count"),
            F.round(F.sum("hba1c_sum") / F.sum("readings"), 6).alias("avg_hba1c"),
            F.max("encounter_date").alias("last_visit"),
        )
        .filter(col("avg_hba1c") > target_hba1c)
    )
    return (
        patients.select(
            "patient_id", patient_name(), clock.age(as_of).alias("age"), "gender"
        )
        .join(uncontrolled_patients, "patient_id")
        .orderBy(desc("avg_hba1c"), "patient_id")
        .limit(limit)
    )


def hba1c_trend(
    patients: DataFrame, encounters: DataFrame, labs: DataFrame
) -> DataFrame:
    """Fit a least-squares HbA1c trend for each diabetes patient tested on two or more dates."""
    sort_key = struct("test_date", "lab_result_id")
    slope = regr_slope("hba1c", clock.epoch_day("test_date")) * 365
    trends = (
        _hba1c_readings(labs)
        .dropna(subset="test_date")
        .groupBy("patient_id")
        .agg(
            count("*").alias("reading_count"),
            F.min("test_date").alias("first_test_date"),
            F.max("test_date").alias("last_test_date"),
            min_by("hba1c", sort_key).alias("first_hba1c"),
            max_by("hba1c", sort_key).alias("last_hba1c"),
            when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("slope_per_year"),
        )
        .filter(clock.days_between("first_test_date", "last_test_date") > 0)
    )
    diabetic_ids = encounters.filter(clinical.diagnosed_with(clinical.DIABETES)).select(
        "patient_id"
    )
    matched_trends = trends.join(patients, "patient_id", "left_semi")
    return matched_trends.join(diabetic_ids.distinct(), "patient_id", "left_semi")


def disease_prevalence(
    patients: DataFrame, encounters: DataFrame, as_of: datetime
) -> DataFrame:
    """Count patients with each chronic condition by age band and gender, excluding soft deletes."""
    condition_flags = (
        encounters.filter(substring("diagnosis_code", 1, 3).isin(*CONDITIONS.values()))
        .groupBy("patient_id")
        .agg(
            *(
                bool_or(clinical.diagnosed_with(category)).alias(name)
                for name, category in CONDITIONS.items()
            )
        )
    )
    return (
        patients.filter(isnull("deleted_at"))
        .join(condition_flags, "patient_id", "left")
        .groupBy(clinical.age_band(clock.age(as_of)).alias("age_group"), "gender")
        .agg(
            count("*").alias("total_patients"),
            *(count_if(name).alias(f"{name}_count") for name in CONDITIONS),
            percent(count_if("diabetes"), count("*")).alias("diabetes_prevalence_pct"),
        )
    )
