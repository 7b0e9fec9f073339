"""Load reconciliation and access-controlled reporting for the stored fact tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.audit_log import AuditTrail
from wardlake.operators import rollups
from wardlake.operators.access import Principal, apply_access_policies
from wardlake.operators.cdc import cdc_current_state
from wardlake.operators.combine import union_with_label
from wardlake.operators.facts import FACTS, Fact
from wardlake.operators.quality import reconcile_load
from wardlake.session import run_concurrently
from wardlake.sources.files import Location
from wardlake.sources.readers import read_table
from wardlake.sources.schemas import ENCOUNTERS, PATIENTS, PRESCRIPTIONS
from wardlake.sources.tables import Table


def read_fact_table(spark: SparkSession, root: str, fact: Fact) -> DataFrame | None:
    """Read a job-written or plain Parquet fact table under ``root``, or return None if missing."""
    path = f"{root}/{fact.name}"
    has_parquet = any(
        name.endswith(".parquet") for name in Location(spark, path).names()
    )
    return (
        read_table(spark, path) if has_parquet or Table(spark, path).exists() else None
    )


def check_fact_load(
    spark: SparkSession, root: str, logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile each fact table's IDs against the current state of its change log.

    The check is read-only and reads only IDs from the fact tables. Missing tables count as empty.
    """

    def reconcile_fact(fact: Fact) -> DataFrame:
        key = fact.entity.key
        expected = cdc_current_state(logs[fact.entity.name], [key])
        actual = read_fact_table(spark, root, fact)
        return reconcile_load(
            expected.limit(0) if actual is None else actual, expected, key
        )

    return union_with_label(
        {fact.name: reconcile_fact(fact) for fact in FACTS.values()}
    )


def read_secured_facts(
    root: str, grants: DataFrame, principal: Principal
) -> dict[str, DataFrame]:
    """Return the five fact tables keyed by name.

    Row-level security by state and contact masking are applied to the patients table.
    """
    facts = {
        fact.name: read_fact_table(grants.sparkSession, root, fact)
        for fact in FACTS.values()
    }
    if missing := [name for name, table in facts.items() if table is None]:
        raise FileNotFoundError(f"{root} lacks {', '.join(missing)}")
    patients_table = FACTS[PATIENTS].name
    return {
        **facts,
        patients_table: apply_access_policies(facts[patients_table], grants, principal),
    }


def fact_reports(
    facts: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    """Build the four analytics reports, keyed by name. Only patient-level ones vary by principal."""
    tables = {entity: facts[fact.name] for entity, fact in FACTS.items()}
    patient_360 = rollups.patient_360(*tables.values(), as_of)
    return {
        "patient_360": patient_360,
        "high_risk_patients": rollups.high_risk_patients(patient_360),
        "monthly_encounter_metrics": rollups.monthly_encounter_metrics(
            tables[ENCOUNTERS]
        ),
        "top_medications": rollups.top_medications(tables[PRESCRIPTIONS]),
    }


def publish_fact_reports(
    root: str, grants: DataFrame, target: str, audit: AuditTrail
) -> dict[str, DataFrame]:
    """Write the four reports for ``audit.principal`` to ``target``, and return the stored results.

    No change log is read. Reports are committed only after all are staged and the access is logged.
    """
    reports = fact_reports(
        read_secured_facts(root, grants, audit.principal), audit.as_of
    )
    tables = {name: Table(audit.spark, f"{target}/{name}") for name in reports}
    base_reports = [name for name in reports if name != "high_risk_patients"]
    base_parts = run_concurrently(
        audit.spark, lambda name: tables[name].stage(reports[name]), base_reports
    )
    parts = dict(zip(base_reports, base_parts))

    # Derive high-risk patients from the staged patient_360 to avoid recomputing it from the facts.
    high_risk = rollups.high_risk_patients(
        tables["patient_360"].preview(parts["patient_360"])
    )
    parts["high_risk_patients"] = tables["high_risk_patients"].stage(high_risk)
    staged = {name: table.preview(parts[name]) for name, table in tables.items()}
    audit.access("REPORT", staged)
    for name, table in tables.items():
        table.commit(parts[name])
    return staged
