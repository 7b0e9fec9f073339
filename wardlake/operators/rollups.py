"""Per-patient and per-month summaries. Every input must have one row per record.

Each child table is aggregated to one row per patient before it is joined. This avoids skew from
the placeholder patient, and join fan-out that would repeat a charge for every lab and prescription.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from wardlake.functions.clock import age, timestamp_lit, midnight
from wardlake.functions.numbers import mean


def count_per_patient(
    df: DataFrame, output_column: str, patient_key: str = "patient_id"
) -> DataFrame:
    """Count the rows per patient into ``output_column``."""
    return df.groupBy(patient_key).agg(count("*").alias(output_column))


def join_patient_totals(
    patients: DataFrame,
    aggregate_dfs: Iterable[DataFrame],
    counts: Sequence[str],
    patient_key: str = "patient_id",
) -> DataFrame:
    """Left join per-patient aggregates, filling nulls in the ``counts`` columns with zero."""
    for aggregate_df in aggregate_dfs:
        patients = patients.join(aggregate_df, patient_key, "left")
    return patients.fillna(0, list(counts))


def patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    prescriptions: DataFrame,
    labs: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Summarize each staged patient's encounters, prescriptions, labs and lifetime charges."""
    encounter_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("total_encounters"),
        F.max("encounter_date").alias("last_encounter_date"),
        F.sum("total_charges").alias("lifetime_charges"),
    )
    aggregate_dfs = [
        encounter_stats,
        count_per_patient(prescriptions, "total_prescriptions"),
        count_per_patient(labs, "total_lab_results"),
    ]
    count_columns = ["total_encounters", "total_prescriptions", "total_lab_results"]
    return join_patient_totals(patients, aggregate_dfs, count_columns).select(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        age(as_of).alias("age"),
        "gender",
        "state",
        *count_columns,
        "last_encounter_date",
        "lifetime_charges",
        timestamp_lit(as_of).alias("summary_updated_at"),
    )


def patient_360(
    patients: DataFrame,
    encounters: DataFrame,
    prescriptions: DataFrame,
    labs: DataFrame,
    vitals: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Combine all five fact tables into one row per patient."""
    in_last_year = col("encounter_date") >= midnight(as_of, months_back=12)
    encounter_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("total_encounters"),
        count_if(in_last_year).alias("encounters_last_year"),
        F.max("encounter_date").alias("last_encounter_date"),
        F.sum("total_charges").alias("lifetime_total_charges"),
    )
    lab_stats = labs.groupBy("patient_id").agg(
        count("*").alias("total_lab_tests"),
        count_if("is_abnormal").alias("abnormal_lab_tests"),
    )
    vitals_stats = vitals.groupBy("patient_id").agg(
        mean("bmi").alias("avg_bmi"),
        avg("blood_pressure_systolic").alias("avg_systolic_bp"),
        avg("blood_pressure_diastolic").alias("avg_diastolic_bp"),
    )
    return join_patient_totals(
        patients.select(
            "patient_id",
            "first_name",
            "last_name",
            "current_age",
            "age_group",
            "gender",
            "state",
        ),
        [
            encounter_stats,
            count_per_patient(prescriptions, "total_prescriptions"),
            lab_stats,
            vitals_stats,
        ],
        counts=[
            "total_encounters",
            "encounters_last_year",
            "total_prescriptions",
            "total_lab_tests",
            "abnormal_lab_tests",
        ],
    )


def high_risk_patients(patient_360_df: DataFrame) -> DataFrame:
    """Filter ``patient_360`` to patients with many abnormal labs or high mean blood pressure or BMI.

    ``risk_factor`` is a constant label, regardless of which rule matched.
    """
    is_high_risk = (
        (col("abnormal_lab_tests") >= 5)
        | (col("avg_systolic_bp") > 140)
        | (col("avg_diastolic_bp") > 90)
        | (col("avg_bmi") > 30)
    )
    return patient_360_df.filter(is_high_risk).withColumn(
        "risk_factor", lit("Multiple abnormal lab results")
    )


def monthly_encounter_metrics(encounters: DataFrame) -> DataFrame:
    """Aggregate volume, unique patients, length of stay and charges by month and encounter type."""
    return encounters.groupBy(
        "encounter_year", "encounter_quarter", "encounter_month", "encounter_type"
    ).agg(
        count("*").alias("total_encounters"),
        count_distinct("patient_id").alias("unique_patients"),
        avg("length_of_stay_days").alias("avg_length_of_stay"),
        F.sum("total_charges").alias("total_charges"),
        mean("total_charges").alias("avg_charges_per_encounter"),
    )


def top_medications(prescriptions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the medications with the most active prescriptions."""
    medication_columns = ["medication_name", "medication_code"]
    return (
        prescriptions.filter(col("status") == "ACTIVE")
        .groupBy(*medication_columns)
        .agg(
            count_distinct("patient_id").alias("unique_patients"),
            count("*").alias("total_prescriptions"),
            avg("treatment_duration_days").alias("avg_treatment_days"),
        )
        .orderBy(desc("total_prescriptions"), *map(asc_nulls_last, medication_columns))
        .limit(limit)
    )
