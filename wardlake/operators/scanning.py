"""Scan tables for protected health information (PHI). Results contain counts, never values."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from wardlake.functions.identifiers import (
    SCAN_PATTERNS,
    contains_identifier,
    may_contain_identifier,
)
from wardlake.operators.combine import union_with_label, union_all
from wardlake.session import create_literal_df
from wardlake.sources.schemas import TEXT

CLASSIFICATIONS = ("PUBLIC", "INTERNAL", "CONFIDENTIAL", "PHI")


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns to scan. Arrays of strings are excluded."""
    return [name for name, dtype in df.dtypes if dtype == TEXT]


def _unpivot_text_columns(df: DataFrame, *id_columns: Column) -> DataFrame:
    """Unpivot text columns into ``column_name`` and ``value`` so that one pass scans them all."""
    value_columns = [f"`{name}`" for name in text_columns(df)] or [
        lit(None).cast(TEXT).alias("_")
    ]
    return df.unpivot(list(id_columns), value_columns, "column_name", "value")


def find_phi_matches(df: DataFrame, *id_columns: Column) -> DataFrame:
    """Return one row per ``kind`` of identifier found in each text value. Supports streaming."""
    value = col("value")
    matched_kinds = array(
        *(when(value.rlike(regex), kind) for kind, regex in SCAN_PATTERNS.items())
    )
    return (
        _unpivot_text_columns(df, *id_columns)
        .filter(may_contain_identifier(value))
        .withColumn("kind", explode(matched_kinds))
        .drop("value")
        .dropna(subset="kind")
    )


def scan_phi(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows containing an SSN, email or phone number, per table, text column and kind."""

    def scan_table(df: DataFrame) -> DataFrame:
        match_counts = (
            find_phi_matches(df)
            .groupBy("column_name", "kind")
            .agg(count("*").alias("row_count"))
        )
        return match_counts.withColumn("rows_scanned", df.agg(count("*")).scalar())

    return union_with_label({name: scan_table(df) for name, df in tables.items()})


@dataclass(frozen=True)
class ClassificationTag:
    """A data classification tag.

    ``on`` is its scope: () for the database, (schema,) or (schema, table, column).
    """

    value: str
    on: tuple[str, ...] = ()

    def __post_init__(self):
        if self.value not in CLASSIFICATIONS:
            raise ValueError(
                f"{self.value!r} is not one of {', '.join(CLASSIFICATIONS)}"
            )
        if len(self.on) not in (0, 1, 3):
            raise ValueError(
                f"{self.on} is neither the database, a schema nor a column"
            )


def classify_columns(
    tables: Mapping[tuple[str, str], DataFrame], tags: Iterable[ClassificationTag]
) -> DataFrame:
    """Assign each text column its most specific tag, and flag identifiers in those not tagged PHI.

    ``tables`` is keyed by schema name and table name.
    """
    tags_by_scope = {tag.on: tag.value for tag in tags}
    keys = ["schema_name", "table_name", "column_name"]

    def describe_column(*column_path: str) -> dict[str, str]:
        metadata = dict(zip(keys, column_path))
        for level, scope in (
            ("COLUMN", column_path),
            ("SCHEMA", column_path[:1]),
            ("DATABASE", ()),
        ):
            if scope in tags_by_scope:
                return {
                    **metadata,
                    "classification": tags_by_scope[scope],
                    "tag_level": level,
                }
        return metadata

    findings = union_all(
        _unpivot_text_columns(
            df, lit(schema).alias("schema_name"), lit(table).alias("table_name")
        )
        .filter(contains_identifier(col("value")))
        .select(*keys)
        for (schema, table), df in tables.items()
    )
    columns_df = create_literal_df(
        findings.sparkSession,
        [
            describe_column(*table_path, column)
            for table_path, df in tables.items()
            for column in text_columns(df)
        ],
        ", ".join(f"{name} string" for name in [*keys, "classification", "tag_level"]),
    )
    is_exposed = (col("phi_rows") > 0) & ~col("classification").eqNullSafe("PHI")
    return (
        columns_df.join(
            findings.groupBy(*keys).agg(count("*").alias("phi_rows")), keys, "left"
        )
        .fillna(0, "phi_rows")
        .withColumn("exposed", is_exposed)
    )
