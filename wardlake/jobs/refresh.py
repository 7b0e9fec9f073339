"""Scheduled fact table refresh and CDC backlog monitoring."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from wardlake.jobs.audit_log import AuditTrail
from wardlake.operators.combine import union_with_label
from wardlake.operators.facts import FACTS, Fact
from wardlake.operators.monitoring import HighWaterMark, change_backlog, table_freshness
from wardlake.operators.quality import table_row_counts
from wardlake.operators.spend import warehouse_credits
from wardlake.session import run_concurrently, create_literal_df
from wardlake.sources.readers import read_source
from wardlake.sources.schemas import METERING
from wardlake.sources.tables import Table, write_clustered

INITIAL_WATERMARK = HighWaterMark(datetime(1970, 1, 1))

Logs = Mapping[str, DataFrame]


def build_fact(
    fact: Fact, change_log: DataFrame, root: str, as_of: datetime
) -> DataFrame:
    """Overwrite a fact table under ``root`` from its change log and return the written table."""
    return write_clustered(
        fact.from_log(change_log, as_of), f"{root}/{fact.name}", fact.cluster_keys
    )


def refresh_facts(
    spark: SparkSession, logs: Logs, root: str, as_of: datetime
) -> DataFrame:
    """Rebuild all five fact tables and return their row counts. ``logs`` is keyed by table name."""
    facts = list(FACTS.values())
    fact_dfs = run_concurrently(
        spark, lambda fact: build_fact(fact, logs[fact.entity.name], root, as_of), facts
    )
    return table_row_counts({fact.name: df for fact, df in zip(facts, fact_dfs)})


def read_watermarks(
    spark: SparkSession, root: str, initial: HighWaterMark = INITIAL_WATERMARK
) -> dict[str, HighWaterMark]:
    """Return each change log's watermark under ``root``, or ``initial`` if none is committed."""
    watermark_table = Table(spark, f"{root}/consumed_marks")
    rows = watermark_table.read().collect() if watermark_table.exists() else []
    watermarks = {
        row.table_name: HighWaterMark(row.consumed_at, row.last_seq) for row in rows
    }
    return {entity.name: watermarks.get(entity.name, initial) for entity in FACTS}


def _commit_watermarks(
    spark: SparkSession, logs: Logs, root: str, as_of: datetime
) -> None:
    # An empty log gets the minimum sequence, so new changes are pending regardless of capture time.
    max_seq = coalesce(F.max("_cdc_seq"), lit(-(2**63)))
    max_seq_rows = union_with_label(
        {name: log.agg(max_seq) for name, log in logs.items()}
    ).collect()
    watermarks = [
        {"table_name": name, **asdict(HighWaterMark(as_of, last_seq))}
        for name, last_seq in max_seq_rows
    ]
    schema = "table_name string, consumed_at timestamp_ntz, last_seq bigint"
    Table(spark, f"{root}/consumed_marks").replace(
        create_literal_df(spark, watermarks, schema)
    )


def run_analytics_refresh(
    data_dir: str,
    root: str,
    audit: AuditTrail,
    initial: HighWaterMark = INITIAL_WATERMARK,
) -> DataFrame:
    """Rebuild the fact tables if changes are pending, sum weekly credits and log each stage.

    Watermarks are committed only after all fact tables are written, so the next run recovers from
    an interrupted one. Errors are logged and re-raised. Returns ``metric``, ``subject`` and ``value``.
    """
    spark = audit.spark
    as_of = audit.as_of
    try:
        logs = {entity.name: read_source(spark, data_dir, entity) for entity in FACTS}
        backlog_df = change_backlog(logs, read_watermarks(spark, root, initial), as_of)
        pending_counts = dict(
            backlog_df.select("table_name", "pending_changes").collect()
        )
        metrics = {"pending_changes": pending_counts}
        audit.event("BACKLOG", json.dumps(pending_counts))

        if any(pending_counts.values()):
            metrics["fact_rows"] = dict(
                refresh_facts(spark, logs, root, as_of).collect()
            )
            _commit_watermarks(spark, logs, root, as_of)
            audit.event("FACTS_REBUILT", json.dumps(metrics["fact_rows"]))

        usage_rows = warehouse_credits(
            read_source(spark, data_dir, METERING), as_of
        ).collect()
        for metric in ("credits", "metering_rows"):
            metrics[metric] = {row.warehouse_name: row[metric] for row in usage_rows}
        audit.event("WEEKLY_CREDITS", json.dumps(metrics["credits"], default=str))
    except Exception as error:
        audit.failure("REFRESH_FAILED", error)
        raise
    audit.event("REFRESH_FINISHED", f"{sum(pending_counts.values())} changes consumed")

    metric_rows = [
        {"metric": metric, "subject": subject, "value": str(value)}
        for metric, values in metrics.items()
        for subject, value in values.items()
    ]
    return create_literal_df(
        spark, metric_rows, "metric string, subject string, value decimal(38,4)"
    )


class CaptureStatus(NamedTuple):
    """CDC backlog and table freshness reports."""

    backlog: DataFrame
    freshness: DataFrame


def monitor_capture(
    logs: Logs,
    watermarks: Mapping[str, HighWaterMark],
    refresh_log: DataFrame,
    as_of: datetime,
) -> CaptureStatus:
    """Report backlog per log and freshness per maintained table, without advancing watermarks."""
    return CaptureStatus(
        change_backlog(logs, watermarks, as_of), table_freshness(refresh_log, as_of)
    )
