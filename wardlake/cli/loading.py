"""Commands for loading the raw, fact and demo tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.audit_log import AuditTrail
from wardlake.jobs.demo import load_seed_tables, load_synthetic_logs
from wardlake.jobs.ingest import ingest_change_log, load_as_changes
from wardlake.jobs.refresh import run_analytics_refresh
from wardlake.operators.access import ENGINEER, Principal
from wardlake.operators.seed import SeedSizes
from wardlake.operators.synthetic import DEFAULT_SEED
from wardlake.sources.files import Location
from wardlake.sources.readers import read_table, source_path
from wardlake.sources.schemas import ENTITIES, Entity


def initial_load(
    spark: SparkSession, extracts: str, data: str, as_of: datetime
) -> None:
    """Overwrite change logs with the full extracts of the same names in ``extracts``."""
    paths = {entity: source_path(extracts, entity) for entity in ENTITIES}
    extracts_by_entity = {
        entity: read_table(spark, path)
        for entity, path in paths.items()
        if Location(spark, path).exists()
    }
    if not extracts_by_entity:
        raise FileNotFoundError(f"{extracts} holds no extract")
    load_as_changes(spark, extracts_by_entity, data, as_of)


def ingest(spark: SparkSession, entity: Entity, source: str, data: str) -> DataFrame:
    """Validate incoming CDC files, append new records and quarantine invalid ones."""
    return ingest_change_log(spark, entity, source, data)


def refresh(
    spark: SparkSession,
    data: str,
    facts: str,
    audit_log: str,
    user: str,
    as_of: datetime,
    role: str = ENGINEER,
) -> DataFrame:
    """Rebuild the five fact tables if any change is pending."""
    audit = AuditTrail(spark, audit_log, Principal(user, role), as_of)
    return run_analytics_refresh(data, facts, audit)


def generate(
    spark: SparkSession,
    out: str,
    as_of: datetime,
    patients: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic patients, encounters and lab results in a new data directory."""
    if Location(spark, out).names():
        raise FileExistsError(
            f"{out} is not empty, and invented rows must not replace real ones"
        )
    return load_synthetic_logs(spark, patients, out, as_of, seed)


def seed_demo(
    spark: SparkSession,
    out: str,
    user: str,
    as_of: datetime,
    patients: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Seed the demo tables with related patients, encounters and lab results."""
    return load_seed_tables(
        spark, SeedSizes.for_patients(patients), out, as_of, user, seed
    )


COMMANDS = (initial_load, ingest, refresh, generate, seed_demo)
