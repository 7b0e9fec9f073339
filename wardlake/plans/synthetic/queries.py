"""Synthetic tables that match the size of the source tables or reference them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.demo import load_seed_tables
from wardlake.operators.seed import SeedSizes
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources.schemas import ENCOUNTERS, PATIENTS


def _patient_count(spark: SparkSession, data_dir: str) -> int:
    return Layers(spark, data_dir).raw(PATIENTS).select(PATIENTS.key).distinct().count()


def seed_tables_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load related demo tables sized to the all-time patient count and return their row counts."""
    sizes = SeedSizes.for_patients(_patient_count(spark, data_dir))
    return load_seed_tables(
        spark, sizes, new_work_dir(spark, "demo"), as_of, "demo_service"
    )
