"""The five fact tables, built from staged current rows. ``created_at`` is the build time."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, month, quarter, year

from wardlake.functions.clinical import bmi_category, life_stage
from wardlake.functions.clock import age, timestamp_lit
from wardlake.operators.cdc import cdc_current_state, is_live
from wardlake.operators.staging import STAGING_TRANSFORMS
from wardlake.sources import schemas


def _project_fact(
    staged: DataFrame, as_of: datetime, *columns: Column | str
) -> DataFrame:
    live_records = staged.filter(is_live()).drop(
        "processed_timestamp", *schemas.CDC_COLUMNS
    )
    return live_records.select(*columns, timestamp_lit(as_of).alias("created_at"))


def patients_fact(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build the patients fact, adding age and age group and omitting address and insurance."""
    return _project_fact(
        staged,
        as_of,
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        age(as_of).alias("current_age"),
        life_stage(age(as_of)).alias("age_group"),
        "gender",
        "state",
        "email",
        "phone",
    )


def encounters_fact(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build the encounters fact with date parts. Day of week is 0 (Sunday) to 6 (Saturday)."""
    return _project_fact(
        staged,
        as_of,
        "encounter_id",
        "patient_id",
        "encounter_type",
        "encounter_date",
        "facility_id",
        "provider_id",
        "primary_diagnosis_code",
        "encounter_status",
        "admission_date",
        "discharge_date",
        "total_charges",
        year("encounter_date").cast("long").alias("encounter_year"),
        quarter("encounter_date").cast("long").alias("encounter_quarter"),
        month("encounter_date").cast("long").alias("encounter_month"),
        (dayofweek("encounter_date") - 1).cast("long").alias("encounter_day_of_week"),
        "length_of_stay_days",
    )


def prescriptions_fact(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build the prescriptions fact from the staged columns, including all statuses."""
    return _project_fact(staged, as_of, "*")


def lab_results_fact(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build the lab results fact with result year and quarter, including pending results."""
    return _project_fact(
        staged,
        as_of,
        "*",
        year("result_date").cast("long").alias("result_year"),
        quarter("result_date").cast("long").alias("result_quarter"),
    )


def vital_signs_fact(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build the vital signs fact with the BMI category."""
    return _project_fact(
        staged, as_of, "*", bmi_category(col("bmi")).alias("bmi_category")
    )


@dataclass(frozen=True)
class Fact:
    """A fact table definition: source entity, transform and the date column used for lookups."""

    name: str
    entity: schemas.Entity
    from_staged: Callable[[DataFrame, datetime], DataFrame]
    lookup_date: str | None = None

    @property
    def cluster_keys(self) -> tuple[str, ...]:
        """Clustering keys, ending in the record id so one patient's undated rows can be split."""
        return (
            ("patient_id", self.lookup_date, self.entity.key)
            if self.lookup_date
            else ()
        )

    def from_log(self, log: DataFrame, as_of: datetime) -> DataFrame:
        current = cdc_current_state(log, [self.entity.key])
        return self.from_staged(STAGING_TRANSFORMS[self.entity](current, as_of), as_of)


FACTS = {
    fact.entity: fact
    for fact in (
        Fact("patients_fact", schemas.PATIENTS, patients_fact),
        Fact("encounters_fact", schemas.ENCOUNTERS, encounters_fact, "encounter_date"),
        Fact(
            "prescriptions_fact",
            schemas.PRESCRIPTIONS,
            prescriptions_fact,
            "start_date",
        ),
        Fact("lab_results_fact", schemas.LAB_RESULTS, lab_results_fact, "result_date"),
        Fact("vital_signs_fact", schemas.VITAL_SIGNS, vital_signs_fact),
    )
}
