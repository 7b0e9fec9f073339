"""Append-only audit log of user and job activity."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    sha2,
    uuid,
    when,
)

from wardlake.functions.clock import timestamp_lit
from wardlake.functions.text import row_digest
from wardlake.operators.access import Principal
from wardlake.operators.quality import table_row_counts
from wardlake.operators.skew import first_per_group
from wardlake.session import create_literal_df
from wardlake.sources.schemas import LONG, TEXT, TIMESTAMP, to_ddl, evolve_schema
from wardlake.sources.tables import Table

EVENT_COLUMNS = {
    "event_timestamp": TIMESTAMP,
    "user_name": TEXT,
    "role_name": TEXT,
    "query_id": TEXT,
    "query_text": TEXT,
    "database_name": TEXT,
    "schema_name": TEXT,
    "object_name": TEXT,
    "object_type": TEXT,
    "rows_accessed": LONG,
    "execution_status": TEXT,
    "error_message": TEXT,
}


def query_history_to_events(query_history: DataFrame) -> DataFrame:
    """Rename query history columns to match the audit log schema."""
    return query_history.withColumnsRenamed(
        {"start_time": "event_timestamp", "rows_produced": "rows_accessed"}
    )


def _conform_to_log_schema(events: DataFrame) -> DataFrame:
    return evolve_schema(EVENT_COLUMNS, events, "access events").select(*EVENT_COLUMNS)


def _with_defaults(
    entries: DataFrame, principal: Principal, as_of: datetime
) -> DataFrame:
    timestamped = entries.withColumn(
        "event_timestamp", coalesce("event_timestamp", timestamp_lit(as_of))
    )
    return timestamped.fillna(
        {"user_name": principal.user, "role_name": principal.role}
    )


def append_audit_events(
    events: DataFrame,
    path: str,
    principal: Principal,
    as_of: datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Append the ``events`` that aren't logged yet, and return the full log.

    Events may have any subset of ``EVENT_COLUMNS``. A missing timestamp defaults to ``as_of``, and
    a missing user or role to that of ``principal``.

    Events are deduplicated on ``query_id`` and ``object_name``, regardless of who reports them or
    their status. Events without a ``query_id`` are deduplicated on a content hash. If they also
    lack a timestamp or user, the hash includes ``run_id``, or else ``principal`` and ``as_of``.
    """
    run_key = lit(run_id or f"{principal.user} {principal.role} {as_of.isoformat()}")
    needs_run_key = isnull("event_timestamp") | isnull("user_name")
    content_key = concat_ws(
        " ", row_digest(list(EVENT_COLUMNS)), when(needs_run_key, run_key)
    )
    query_key = when(isnotnull("query_id"), row_digest(["query_id", "object_name"]))
    log_id = coalesce(query_key, sha2(content_key, 256))
    keyed = _conform_to_log_schema(events).select(log_id.alias("log_id"), "*")
    entries = first_per_group(
        keyed, ["log_id"], [col("execution_status").eqNullSafe("RUNNING")]
    )
    min_timestamp = F.min(coalesce("event_timestamp", timestamp_lit(datetime.min)))
    log = Table(events.sparkSession, path)
    log.append_new(
        _with_defaults(entries, principal, as_of),
        ["log_id"],
        among=col("event_timestamp") >= keyed.agg(min_timestamp).scalar(),
    )
    return log.read()


@dataclass(frozen=True)
class AuditTrail:
    """Writes a job's events to the audit log at ``path``."""

    spark: SparkSession
    path: str
    principal: Principal
    as_of: datetime

    def event(self, action: str, details: str) -> None:
        """Log a completed stage as ``<action>: <details>``."""
        self._append_one(query_text=f"{action}: {details}", execution_status="SUCCESS")

    def failure(self, action: str, error: Exception) -> None:
        """Log a failure with only the exception type, since the message may contain PHI."""
        name = type(error).__name__
        self._append_one(
            query_text=f"{action}: {name}", execution_status="FAIL", error_message=name
        )

    def access(self, action: str, tables: dict[str, DataFrame]) -> None:
        """Log one entry per table with its row count."""
        self._append(
            table_row_counts(tables).select(
                concat(lit(f"{action}: "), "table_name").alias("query_text"),
                col("table_name").alias("object_name"),
                lit("TABLE").alias("object_type"),
                col("row_count").alias("rows_accessed"),
                lit("SUCCESS").alias("execution_status"),
            )
        )

    def _append_one(self, **event: str) -> None:
        self._append(create_literal_df(self.spark, [event], to_ddl(EVENT_COLUMNS)))

    def _append(self, events: DataFrame) -> None:
        entries = _conform_to_log_schema(events).select(uuid().alias("log_id"), "*")
        Table(self.spark, self.path).append(
            _with_defaults(entries, self.principal, self.as_of)
        )
