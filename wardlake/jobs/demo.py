"""Jobs that load synthetic data for demos and load tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.ingest import load_as_changes
from wardlake.operators import synthetic
from wardlake.operators.quality import dataset_profile, table_row_counts
from wardlake.operators.seed import SeedSizes, generate_seed_tables
from wardlake.operators.synthetic import DEFAULT_SEED
from wardlake.session import run_concurrently
from wardlake.sources.schemas import ENCOUNTERS, LAB_RESULTS, PATIENTS, evolve_schema
from wardlake.sources.tables import Table


def load_seed_tables(
    spark: SparkSession,
    sizes: SeedSizes,
    folder: str,
    as_of: datetime,
    user: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite the three demo tables in ``folder``, and return their row counts."""
    tables = generate_seed_tables(spark, sizes, as_of, user, seed)
    written_dfs = run_concurrently(
        spark,
        lambda name: Table(spark, f"{folder}/{name}").replace(tables[name]),
        tables,
    )
    return table_row_counts(dict(zip(tables, written_dfs)))


def load_synthetic_logs(
    spark: SparkSession,
    patient_count: int,
    target: str,
    as_of: datetime,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic patient, encounter and lab change logs to ``target``, and profile them."""
    patients = synthetic.generate_patients(spark, patient_count, as_of, seed)
    encounters = synthetic.generate_encounters(patients, seed=seed)
    labs = synthetic.generate_labs(encounters, seed=seed)
    source_dfs = {
        PATIENTS: patients,
        ENCOUNTERS: encounters.withColumnsRenamed(
            {"diagnosis_code": "primary_diagnosis_code", "status": "encounter_status"}
        ),
        LAB_RESULTS: labs.withColumnRenamed("provider_id", "ordering_provider_id"),
    }
    extracts = {
        entity: evolve_schema(entity.record_columns, df, entity.name)
        for entity, df in source_dfs.items()
    }
    return dataset_profile(*load_as_changes(spark, extracts, target, as_of).values())
