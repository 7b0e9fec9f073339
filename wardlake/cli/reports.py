"""Commands for queries and reports."""

import inspect
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli.options import write_or_return, write_or_return_all, read_key
from wardlake.functions.identifiers import register_redaction
from wardlake.jobs.refresh import monitor_capture, read_watermarks
from wardlake.operators.facts import FACTS
from wardlake.plans.catalog import Query, all_queries
from wardlake.plans.layers import Layers
from wardlake.sources import schemas
from wardlake.sources.schemas import ENTITIES
from wardlake.sources.tables import Table


def _build_query_kwargs(query_fn: Query, as_of: datetime, key_file: str | None) -> dict:
    """Build the ``as_of`` and ``key`` kwargs, including each only if the query accepts it."""
    parameters = inspect.signature(query_fn).parameters
    kwargs = {"as_of": as_of} if "as_of" in parameters else {}
    return {**kwargs, "key": read_key(key_file)} if "key" in parameters else kwargs


def query(
    spark: SparkSession,
    name: str,
    data: str,
    as_of: datetime,
    patients: str | None = None,
    key_file: str | None = None,
    out: str | None = None,
    csv: bool = False,
) -> DataFrame | None:
    """Run a catalog query and display a preview or write the full result.

    Patient panel queries accept a comma-separated list of patient IDs.
    """
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; there are {', '.join(sorted(queries))}"
        )
    kwargs = _build_query_kwargs(queries[name], as_of, key_file)
    if patients is not None:
        kwargs["patient_ids"] = patients.split(",")
    return write_or_return(queries[name](spark, data, **kwargs), out, csv)


def sql(
    spark: SparkSession,
    statement: str,
    data: str,
    as_of: datetime,
    key_file: str | None = None,
    out: str | None = None,
) -> DataFrame | None:
    """Run Spark SQL with all source tables and catalog queries available as temporary views."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for source in schemas.SOURCES:
        if source.name in tokens:
            Layers(spark, data).raw(source).createOrReplaceTempView(source.name)
    for entity, fact in FACTS.items():
        if fact.name in tokens:
            Layers(spark, data).fact(entity, as_of).createOrReplaceTempView(fact.name)
            tokens.remove(fact.name)
    for name, query_fn in all_queries().items():
        if name in tokens:
            query_fn(
                spark, data, **_build_query_kwargs(query_fn, as_of, key_file)
            ).createOrReplaceTempView(name)
    register_redaction(spark)
    return write_or_return(spark.sql(statement), out)


def monitor(
    spark: SparkSession, data: str, facts: str, as_of: datetime, out: str | None = None
) -> Sequence[DataFrame]:
    """Report the changes pending for the next refresh and each table's freshness."""
    layers = Layers(spark, data)
    change_logs = layers.raw_tables(*ENTITIES)
    refresh_log = layers.raw(schemas.REFRESH_LOG)
    status = monitor_capture(
        change_logs, read_watermarks(spark, facts), refresh_log, as_of
    )
    return write_or_return_all(status._asdict(), out)


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the paths in a table that have been superseded by later writes."""
    for path in Table(spark, table).superseded():
        print(path)


COMMANDS = (query, sql, monitor, list_superseded)
