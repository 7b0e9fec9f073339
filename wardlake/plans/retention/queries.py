"""The retention snapshot of the patient table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.backups import snapshot_table
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources.schemas import PATIENTS

BACKUP_USER = "backup_service"


def retention_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Take a write-once snapshot of the current patients with a seven-year retention period."""
    patients = Layers(spark, data_dir).records(PATIENTS)
    return snapshot_table(patients, new_work_dir(spark, "backups"), as_of, BACKUP_USER)
