"""Stateless staging transforms for CDC records, shared by batch and streaming jobs.

Each transform keeps only INSERTs and UPDATEs. ``as_of`` is written to ``processed_timestamp``;
streaming jobs pass None to use each micro-batch's timestamp.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, upper

from wardlake.functions.clinical import blood_pressure_status, temperature_status
from wardlake.functions.clock import days_between, timestamp_lit
from wardlake.functions.text import mask_except_last_four, trim_lower, trim_upper
from wardlake.operators.cdc import is_live
from wardlake.sources import schemas

# Lab result flags for high (H), low (L) and otherwise abnormal (A) values.
ABNORMAL_FLAGS = ("H", "L", "A")


def _stage_changes(
    changes: DataFrame, as_of: datetime | None, *columns: Column | str
) -> DataFrame:
    processed_at = localtimestamp() if as_of is None else timestamp_lit(as_of)
    return changes.filter(is_live()).select(
        *columns, processed_at.alias("processed_timestamp"), *schemas.CDC_COLUMNS
    )


def stage_patients(changes: DataFrame, as_of: datetime | None) -> DataFrame:
    """Normalise names and contact fields, and mask all but the last four digits of the SSN."""
    return _stage_changes(
        changes,
        as_of,
        "patient_id",
        trim_upper("first_name").alias("first_name"),
        trim_upper("last_name").alias("last_name"),
        "date_of_birth",
        upper("gender").alias("gender"),
        mask_except_last_four("***-**-", "ssn").alias("ssn_masked"),
        "phone",
        trim_lower("email").alias("email"),
        "address",
        "city",
        upper("state").alias("state"),
        "zip_code",
        "insurance_id",
    )


def stage_encounters(changes: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add the length of stay in calendar days and drop free-text columns."""
    return _stage_changes(
        changes,
        as_of,
        "encounter_id",
        "patient_id",
        "encounter_type",
        "encounter_date",
        "facility_id",
        "provider_id",
        "primary_diagnosis_code",
        "secondary_diagnosis_codes",
        "encounter_status",
        "admission_date",
        "discharge_date",
        "total_charges",
        days_between("admission_date", "discharge_date").alias("length_of_stay_days"),
    )


def stage_prescriptions(changes: DataFrame, as_of: datetime | None) -> DataFrame:
    """Normalise the medication name and add the treatment duration in days."""
    return _stage_changes(
        changes,
        as_of,
        "prescription_id",
        "patient_id",
        "encounter_id",
        trim_upper("medication_name").alias("medication_name"),
        "medication_code",
        "dosage",
        "frequency",
        "start_date",
        "end_date",
        days_between("start_date", "end_date").alias("treatment_duration_days"),
        "prescribing_provider_id",
        "pharmacy_id",
        "refills_remaining",
        "status",
    )


def stage_lab_results(
    changes: DataFrame,
    as_of: datetime | None,
    abnormal_flags: Sequence[str] = ABNORMAL_FLAGS,
) -> DataFrame:
    """Normalise the test name and set ``is_abnormal`` when the flag is in ``abnormal_flags``."""
    is_abnormal = coalesce(col("abnormal_flag").isin(*abnormal_flags), lit(False))
    return _stage_changes(
        changes,
        as_of,
        "lab_result_id",
        "patient_id",
        "encounter_id",
        trim_upper("test_name").alias("test_name"),
        "test_code",
        "result_value",
        "result_unit",
        "reference_range",
        "abnormal_flag",
        "result_date",
        "ordering_provider_id",
        "lab_facility_id",
        is_abnormal.alias("is_abnormal"),
    )


def stage_vital_signs(changes: DataFrame, as_of: datetime | None) -> DataFrame:
    """Classify blood pressure and temperature. Implausible readings pass through unchanged."""
    reading_columns = [
        name
        for name in schemas.VITAL_SIGNS.record_columns
        if name not in schemas.LIFECYCLE_COLUMNS
    ]
    bp_columns = col("blood_pressure_systolic"), col("blood_pressure_diastolic")
    return _stage_changes(
        changes,
        as_of,
        *reading_columns,
        blood_pressure_status(*bp_columns).alias("bp_status"),
        temperature_status(col("temperature")).alias("temp_status"),
    )


STAGING_TRANSFORMS: dict[
    schemas.Entity, Callable[[DataFrame, datetime | None], DataFrame]
] = {
    schemas.PATIENTS: stage_patients,
    schemas.ENCOUNTERS: stage_encounters,
    schemas.PRESCRIPTIONS: stage_prescriptions,
    schemas.LAB_RESULTS: stage_lab_results,
    schemas.VITAL_SIGNS: stage_vital_signs,
}
