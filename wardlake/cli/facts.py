"""Commands that read the fact tables written by ``refresh`` without modifying them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli.options import write_or_return
from wardlake.jobs import facts as stored
from wardlake.jobs.audit_log import AuditTrail
from wardlake.operators.access import Principal
from wardlake.plans.layers import Layers
from wardlake.session import materialize
from wardlake.sources.readers import read_table
from wardlake.sources.schemas import ENTITIES


def check_facts(
    spark: SparkSession, data: str, facts: str, out: str | None = None
) -> DataFrame:
    """Reconcile fact tables with change logs, failing on a stale, incomplete or duplicate load."""
    change_logs = Layers(spark, data).raw_tables(*ENTITIES)
    report = materialize(stored.check_fact_load(spark, facts, change_logs))
    write_or_return(report, out)
    if failures := [row.asDict() for row in report.filter("NOT load_ok").collect()]:
        raise ValueError(f"some facts differ from their logs: {failures}")
    return report


def fact_reports(
    spark: SparkSession,
    facts: str,
    grants: str,
    user: str,
    role: str,
    out: str,
    audit_log: str,
    as_of: datetime,
) -> None:
    """Write the four analytics reports for a user, applying the patient table's access policies."""
    audit = AuditTrail(spark, audit_log, Principal(user, role), as_of)
    stored.publish_fact_reports(facts, read_table(spark, grants), out, audit)


def fact_sql(
    spark: SparkSession,
    statement: str,
    facts: str,
    grants: str,
    user: str,
    role: str,
    audit_log: str,
    as_of: datetime,
    out: str | None = None,
) -> DataFrame | None:
    """Run and audit Spark SQL on fact and report views, applying the user's access policies."""
    principal = Principal(user, role)
    secured_facts = stored.read_secured_facts(
        facts, read_table(spark, grants), principal
    )
    for name, df in {
        **secured_facts,
        **stored.fact_reports(secured_facts, as_of),
    }.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement)
    AuditTrail(spark, audit_log, principal, as_of).event("SQL", statement)
    return write_or_return(result, out)


COMMANDS = (check_facts, fact_reports, fact_sql)
