"""Helpers for shared CLI options."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from wardlake.sources.csv_export import export_csv
from wardlake.sources.tables import Table


def write_or_return(
    df: DataFrame, out: str | None, csv: bool = False
) -> DataFrame | None:
    """Write ``df`` to ``out``, or return it for display if ``out`` is None."""
    if out is None:
        return df
    if csv:
        export_csv(df, out)
    else:
        Table(df.sparkSession, out).replace(df)
    return None


def write_or_return_all(
    reports: Mapping[str, DataFrame], out: str | None
) -> list[DataFrame]:
    """Write each report to ``out/<name>``, or return them all for display if ``out`` is None."""
    if out is None:
        return list(reports.values())
    for name, df in reports.items():
        write_or_return(df, f"{out}/{name}")
    return []


def read_key(key_file: str | None) -> str:
    """Read the pseudonymization key from a file, keeping it out of ``ps`` and shell history."""
    if key_file is None:
        raise ValueError("this needs a --key-file for its pseudonyms")
    return Path(key_file).read_text("utf-8").strip()
