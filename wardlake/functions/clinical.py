"""Clinical vocabularies and thresholds."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from wardlake.functions.numbers import bucketize

# ICD-10 categories for the tracked chronic conditions.
DIABETES = "E11"
HYPERTENSION = "I10"
COPD = "J44"

HBA1C = "HBA1C"

# Encounter types that occupy a bed and end with a discharge.
STAY_TYPES = ("INPATIENT", "EMERGENCY")


def diagnosed_with(category: str) -> Column:
    """Check whether a curated encounter's primary diagnosis is in the given ICD-10 category."""
    return col("diagnosis_code").startswith(category)


def is_stay() -> Column:
    """Check whether a curated encounter's type is in ``STAY_TYPES``."""
    return col("encounter_type").isin(*STAY_TYPES)


def is_discharged() -> Column:
    """Check whether a curated encounter has DISCHARGED status and a non-null discharge date."""
    return (col("status") == "DISCHARGED") & col("discharge_date").isNotNull()


def blood_pressure_status(systolic: Column, diastolic: Column) -> Column:
    """Classify blood pressure as hypertensive, hypotensive or normal.

    Either reading can determine the status, and hypertension takes precedence. A null reading
    matches no threshold.
    """
    return (
        when((systolic >= 140) | (diastolic >= 90), "HYPERTENSIVE")
        .when((systolic < 90) | (diastolic < 60), "HYPOTENSIVE")
        .otherwise("NORMAL")
    )


def temperature_status(celsius: Column) -> Column:
    """Classify temperature as fever (> 38 C), hypothermia (< 36 C) or normal (including null)."""
    return (
        when(celsius > 38, "FEVER")
        .when(celsius < 36, "HYPOTHERMIA")
        .otherwise("NORMAL")
    )


def bmi_category(bmi: Column) -> Column:
    """Bucket BMI into the WHO adult weight categories, using contiguous ranges."""
    return bucketize(
        bmi, [(18.5, "Underweight"), (25, "Normal"), (30, "Overweight")], "Obese"
    )


def life_stage(age: Column) -> Column:
    """Bucket age into the three groups used by the patient fact table."""
    return bucketize(age, [(18, "Pediatric"), (65, "Adult")], "Senior")


def age_band(age: Column) -> Column:
    """Bucket age into the four groups used by population reports."""
    return bucketize(age, [(18, "0-17"), (45, "18-44"), (65, "45-64")], "65+")
