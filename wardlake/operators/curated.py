"""Curated tables: current records with standardized column names and code values.

Clinical queries and research extracts read these tables. Soft-deleted rows are retained, with
``deleted_at`` set.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from wardlake.functions.numbers import first_match
from wardlake.sources.schemas import (
    ENCOUNTERS,
    LAB_RESULTS,
    LIFECYCLE_COLUMNS,
    PATIENTS,
    Entity,
)

# Maps upper-cased lab flags to their canonical values. Normal results have a null flag.
FLAG_ALIASES = {"H": "HIGH", "L": "LOW", "NORMAL": None}


def curated_patients(current: DataFrame) -> DataFrame:
    """Select the patient record columns, unchanged from the source."""
    return current.select(*PATIENTS.record_columns)


def curated_encounters(current: DataFrame) -> DataFrame:
    """Return encounters with type and status normalized to upper case."""
    return current.select(
        "encounter_id",
        "patient_id",
        upper("encounter_type").alias("encounter_type"),
        "encounter_date",
        "provider_id",
        "facility_id",
        "chief_complaint",
        col("primary_diagnosis_code").alias("diagnosis_code"),
        "diagnosis_description",
        "discharge_date",
        upper("encounter_status").alias("status"),
        *LIFECYCLE_COLUMNS,
    )


def curated_lab_results(
    current: DataFrame, spellings: Mapping[str, str | None] = FLAG_ALIASES
) -> DataFrame:
    """Return lab results with normalized flags. Unmapped flags pass through in upper case."""
    flag = upper("abnormal_flag")
    normalized_flag = first_match(
        [(flag == old, new) for old, new in spellings.items()], flag
    )
    return current.select(
        "lab_result_id",
        "encounter_id",
        "patient_id",
        "test_code",
        "test_name",
        "result_value",
        "result_unit",
        "reference_range",
        normalized_flag.alias("abnormal_flag"),
        "test_date",
        "result_date",
        col("ordering_provider_id").alias("provider_id"),
        *LIFECYCLE_COLUMNS,
    )


_CURATED_TRANSFORMS = {
    PATIENTS: curated_patients,
    ENCOUNTERS: curated_encounters,
    LAB_RESULTS: curated_lab_results,
}


def conform_curated(current: DataFrame, entity: Entity) -> DataFrame:
    """Conform ``entity``'s current rows to its curated schema."""
    return _CURATED_TRANSFORMS[entity](current)
