"""Reporting queries for clinicians and hospital operations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import dashboard, episodes, identity, population, throughput
from wardlake.operators import readmissions as returns
from wardlake.operators.dashboard import PatientIds
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources.schemas import CURATED_ENTITIES, ENCOUNTERS, LAB_RESULTS, PATIENTS
from wardlake.sources.tables import Table


def _load_curated_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Layers(spark, data_dir).curated(entity) for entity in CURATED_ENTITIES]


def patient_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    patient_ids: PatientIds = None,
) -> DataFrame:
    """Return each patient's name, age, visit and lab counts, and time since the last visit."""
    layers = Layers(spark, data_dir)
    tables = [layers.curated_for(entity, patient_ids) for entity in CURATED_ENTITIES]
    return dashboard.patient_dashboard(*tables, as_of, patient_ids)


def recent_encounters(
    spark: SparkSession, data_dir: str, patient_ids: PatientIds = None
) -> DataFrame:
    """Return the 10 latest encounters per patient."""
    encounters = Layers(spark, data_dir).curated_for(ENCOUNTERS, patient_ids)
    return dashboard.recent_encounters(encounters, patient_ids)


def recent_labs(
    spark: SparkSession, data_dir: str, patient_ids: PatientIds = None
) -> DataFrame:
    """Return the 20 latest lab results per patient."""
    labs = Layers(spark, data_dir).curated_for(LAB_RESULTS, patient_ids)
    return dashboard.recent_labs(labs, patient_ids)


def critical_lab_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return critical results for labs drawn in the last 24 hours, with contact details."""
    layers = Layers(spark, data_dir)
    labs = layers.curated(LAB_RESULTS, dashboard.is_recent_critical(as_of))
    return dashboard.critical_lab_alerts(labs, layers.curated(PATIENTS), as_of)


def ed_census(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return hourly emergency visits, unique patients and mean length of stay for the last day."""
    predicate = dashboard.is_recent_emergency(as_of)
    return dashboard.ed_census(
        Layers(spark, data_dir).curated(ENCOUNTERS, predicate), as_of
    )


def diabetes_cohort(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 100 type 2 diabetes patients with the highest mean HbA1c above 7.0."""
    return population.diabetes_cohort(*_load_curated_tables(spark, data_dir), as_of)


def hba1c_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HbA1c trend for each type 2 diabetes patient."""
    return population.hba1c_trend(*_load_curated_tables(spark, data_dir))


def disease_prevalence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute diabetes, hypertension and chronic lung disease prevalence by age band and gender."""
    layers = Layers(spark, data_dir)
    return population.disease_prevalence(
        layers.curated(PATIENTS), layers.curated(ENCOUNTERS), as_of
    )


def provider_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 50 providers by patients seen in the last three months."""
    predicate = throughput.in_last_quarter("encounter_date", as_of)
    encounters = Layers(spark, data_dir).curated(ENCOUNTERS, predicate)
    return throughput.provider_performance(encounters, as_of)


def lab_turnaround(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 lab tests with the longest mean turnaround in the last three months."""
    predicate = throughput.in_last_quarter("test_date", as_of)
    return throughput.lab_turnaround(
        Layers(spark, data_dir).curated(LAB_RESULTS, predicate), as_of
    )


def approx_lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate turnaround percentiles per laboratory and test over the full history."""
    return throughput.approx_lab_turnaround(
        Layers(spark, data_dir).current(LAB_RESULTS)
    )


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per facility and month, then estimate distinct patient counts."""
    sketches = throughput.patient_sketches(Layers(spark, data_dir).current(ENCOUNTERS))
    stored_sketches = Table(spark, new_work_dir(spark, "patient-sketches")).replace(
        sketches
    )
    return throughput.approx_unique_patients(stored_sketches)


def readmissions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each discharge in the last six months to its return visits within 30 days."""
    layers = Layers(spark, data_dir)
    encounters = layers.curated(ENCOUNTERS, returns.in_last_half_year(as_of))
    return returns.readmissions(encounters, layers.curated(PATIENTS), as_of)


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inpatient and emergency stay to its readmission episode."""
    return episodes.readmission_episodes(Layers(spark, data_dir).curated(ENCOUNTERS))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve patient identities by linking records that share an SSN or email."""
    return identity.patient_identity_groups(Layers(spark, data_dir).curated(PATIENTS))
