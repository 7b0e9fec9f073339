"""Audit and compliance reports built from the query and policy logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from wardlake.functions import clock
from wardlake.functions.identifiers import contains_identifier
from wardlake.functions.numbers import total
from wardlake.operators.combine import union_all
from wardlake.operators.periods import filter_since

CLINICAL_DATABASE = "CLINICAL_DB"

# One policy each for SSN, email, phone and name.
REQUIRED_MASKING_POLICIES = 4


def data_access_audit(
    history: DataFrame,
    as_of: datetime,
    database: str = CLINICAL_DATABASE,
    days: int = 90,
) -> DataFrame:
    """Return all recent queries on ``database``, regardless of execution status."""
    recent = filter_since(history, clock.days_ago(as_of, days))
    return recent.filter(col("database_name") == database).select(
        "query_id",
        "query_text",
        "user_name",
        "role_name",
        "database_name",
        "schema_name",
        "start_time",
        "end_time",
        "total_elapsed_time",
        "rows_produced",
        "execution_status",
    )


def policy_events(policy_log: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return recent masking and row access policy events."""
    return filter_since(policy_log, clock.days_ago(as_of, days), "policy_log_time")


def protected_access_by_user(
    policy_log: DataFrame, history: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Aggregate query and row counts by user, role and protected object.

    A query counts once per object, even if multiple policies applied.
    """
    accesses = (
        policy_events(policy_log, as_of, days)
        .filter(isnotnull("query_id"))
        .select("query_id", "object_name")
        .distinct()
    )
    is_unsuccessful = ~col("execution_status").eqNullSafe("SUCCESS")
    return (
        accesses.join(history, "query_id")
        .groupBy("user_name", "role_name", "object_name")
        .agg(
            count("*").alias("query_count"),
            count_if(is_unsuccessful).alias("unsuccessful_count"),
            total("rows_produced").alias("rows_produced"),
            F.min("start_time").alias("first_access"),
            F.max("start_time").alias("last_access"),
        )
    )


def compliance_report(
    policy_log: DataFrame, history: DataFrame, untagged: DataFrame, as_of: datetime
) -> DataFrame:
    """Run five compliance checks against the logs and data, returning one status row per check.

    ``untagged`` holds the text columns that are served without a PHI tag.
    """
    policy_kind = col("policy_kind")
    mask_count = count_distinct(
        when(policy_kind == "MASKING_POLICY", col("policy_name"))
    )
    exposed_count = sum(
        count_if(contains_identifier(untagged[name])) for name in untagged.columns
    )
    checks = {
        ("Data Masking", "PHI/PII Masking Policies Applied"): policy_log.agg(
            mask_count >= REQUIRED_MASKING_POLICIES
        ),
        ("Access Control", "Row Access Policies Configured"): policy_log.agg(
            count_if(policy_kind == "ROW_ACCESS_POLICY") > 0
        ),
        ("Audit Logging", "Query History Monitoring Active"): data_access_audit(
            history, as_of
        ).agg(count("*") > 0),
        ("Database Security", "Trust Center Enabled"): history.agg(
            count_if(contains_identifier(col("query_text"))) == 0
        ),
        ("Data Classification", "Tags Applied to Sensitive Data"): untagged.agg(
            exposed_count == 0
        ),
    }
    return union_all(
        result.toDF("passed").select(
            lit(category).alias("category"),
            lit(item).alias("check_item"),
            when(col("passed"), "COMPLIANT").otherwise("NON-COMPLIANT").alias("status"),
            clock.timestamp_lit(as_of).alias("check_date"),
        )
        for (category, item), result in checks.items()
    )
