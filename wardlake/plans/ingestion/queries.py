"""Queries that turn landed CDC records into staged, current-state and curated tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.jobs.ingest import ingest_change_log, load_as_changes
from wardlake.operators import cdc, staging
from wardlake.operators.combine import union_with_label
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import run_concurrently, new_work_dir
from wardlake.sources import csv_export, schemas
from wardlake.sources.readers import source_path
from wardlake.sources.schemas import ENCOUNTERS, ENTITIES, LAB_RESULTS, PATIENTS


def change_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five change logs into raw tables and count accepted, rejected and duplicate rows."""
    output_dir = new_work_dir(spark, "raw")

    def ingest(entity: schemas.Entity) -> tuple[str, DataFrame]:
        return entity.name, ingest_change_log(
            spark, entity, source_path(data_dir, entity), output_dir
        )

    return union_with_label(dict(run_concurrently(spark, ingest, ENTITIES)))


def initial_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bootstrap change logs from full patient, encounter and lab extracts and return their rows."""
    layers = Layers(spark, data_dir)
    extracts = {entity: layers.records(entity) for entity in schemas.CURATED_ENTITIES}
    change_logs = load_as_changes(spark, extracts, new_work_dir(spark, "raw"), as_of)
    common_columns = ["patient_id", *schemas.LIFECYCLE_COLUMNS, *schemas.CDC_COLUMNS]
    return union_with_label(
        {
            entity.name: change_log.select(
                col(entity.key).alias("record_id"), *common_columns
            )
            for entity, change_log in change_logs.items()
        }
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current patient records to CSV and read the files back."""
    patients = Layers(spark, data_dir).records(PATIENTS)
    return csv_export.export_csv(
        patients, new_work_dir(spark, "export"), PATIENTS.record_columns
    )


def stage_patients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage patient inserts and updates with normalised names and masked SSNs."""
    return staging.stage_patients(Layers(spark, data_dir).raw(PATIENTS), as_of)


def stage_encounters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage encounter inserts and updates with the length of stay."""
    return staging.stage_encounters(Layers(spark, data_dir).raw(ENCOUNTERS), as_of)


def stage_prescriptions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage prescription inserts and updates with normalised names and treatment duration."""
    return staging.stage_prescriptions(
        Layers(spark, data_dir).raw(schemas.PRESCRIPTIONS), as_of
    )


def stage_lab_results(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage lab result inserts and updates with normalised names and an ``is_abnormal`` flag."""
    return staging.stage_lab_results(Layers(spark, data_dir).raw(LAB_RESULTS), as_of)


def stage_vital_signs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage vital sign inserts and updates with blood pressure and temperature statuses."""
    return staging.stage_vital_signs(
        Layers(spark, data_dir).raw(schemas.VITAL_SIGNS), as_of
    )


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each lab result, excluding deleted records."""
    return Layers(spark, data_dir).current(LAB_RESULTS)


def curated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current patient records, including soft-deleted ones."""
    return Layers(spark, data_dir).curated(PATIENTS)


def curated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current encounters with standardised type and status values."""
    return Layers(spark, data_dir).curated(ENCOUNTERS)


def curated_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current lab results with standardised flag values."""
    return Layers(spark, data_dir).curated(LAB_RESULTS)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each patient record with its validity interval (SCD Type 2)."""
    change_log = Layers(spark, data_dir).raw(PATIENTS).drop("created_at", "updated_at")
    return cdc.build_record_history(change_log, PATIENTS.key)
