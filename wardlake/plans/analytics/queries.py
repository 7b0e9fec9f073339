"""Queries that build, refresh and aggregate the fact tables."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.audit_log import AuditTrail
from wardlake.jobs.refresh import build_fact, run_analytics_refresh
from wardlake.operators import rollups
from wardlake.operators.access import ENGINEER, Principal
from wardlake.operators.facts import FACTS
from wardlake.operators.monitoring import HighWaterMark
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources import schemas
from wardlake.sources.schemas import (
    ENCOUNTERS,
    ENTITIES,
    LAB_RESULTS,
    PATIENTS,
    PRESCRIPTIONS,
)

REFRESH_SERVICE = Principal("refresh_service", ENGINEER)


def analytics_refresh_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one scheduled refresh, treating changes since the start of yesterday as pending."""
    output_dir = new_work_dir(spark, "analytics")
    audit = AuditTrail(spark, f"{output_dir}/access_log", REFRESH_SERVICE, as_of)
    yesterday = datetime.combine(as_of.date() - timedelta(days=1), time.min)
    return run_analytics_refresh(
        data_dir, output_dir, audit, HighWaterMark(yesterday - timedelta.resolution)
    )


def _build_fact_table(
    spark: SparkSession, data_dir: str, entity: schemas.Entity, as_of: datetime
) -> DataFrame:
    change_log = Layers(spark, data_dir).raw(entity)
    return build_fact(
        FACTS[entity], change_log, new_work_dir(spark, "analytics"), as_of
    )


def patients_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the patient fact table."""
    return _build_fact_table(spark, data_dir, PATIENTS, as_of)


def encounters_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the encounter fact table, clustered by patient and visit date."""
    return _build_fact_table(spark, data_dir, ENCOUNTERS, as_of)


def prescriptions_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the prescription fact table, clustered by patient and start date."""
    return _build_fact_table(spark, data_dir, PRESCRIPTIONS, as_of)


def lab_results_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the lab result fact table, clustered by patient and result date."""
    return _build_fact_table(spark, data_dir, LAB_RESULTS, as_of)


def vital_signs_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the vital sign fact table."""
    return _build_fact_table(spark, data_dir, schemas.VITAL_SIGNS, as_of)


def patient_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise encounters, prescriptions, labs and lifetime charges per patient."""
    layers = Layers(spark, data_dir)
    entities = (PATIENTS, ENCOUNTERS, PRESCRIPTIONS, LAB_RESULTS)
    return rollups.patient_summary(
        *(layers.staged(entity, as_of) for entity in entities), as_of
    )


def patient_360(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a consolidated view of each patient from all five change logs."""
    layers = Layers(spark, data_dir)
    return rollups.patient_360(
        *(layers.fact(entity, as_of) for entity in ENTITIES), as_of
    )


def high_risk_patients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return patients with many abnormal labs, high mean blood pressure or high mean BMI."""
    return rollups.high_risk_patients(patient_360(spark, data_dir, as_of))


def monthly_encounter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounter volume, unique patients, length of stay and charges by month and type."""
    return rollups.monthly_encounter_metrics(
        Layers(spark, data_dir).fact(ENCOUNTERS, AS_OF)
    )


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 medications by active prescription count."""
    return rollups.top_medications(Layers(spark, data_dir).fact(PRESCRIPTIONS, AS_OF))
