"""CSV exports that round-trip losslessly."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.files import Location
from wardlake.sources.schemas import to_ddl, require_columns
from wardlake.sources.tables import Part, Table

MANIFEST = "manifest.txt"

# Use RFC 4180 quoting, and preserve whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable across tasks, so keep each file small.
_ROWS_PER_FILE = 1_000_000


class CsvExport(Table):
    """A table stored as CSV with a header. Null is an empty field; an empty string is ``""``.

    Previous exports are never deleted. ``MANIFEST`` lists the latest export's files for external
    tools, one path per line, relative to the export directory.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        super().__init__(spark, path)
        self.columns = columns

    def commit(self, part: Part) -> None:
        super().commit(part)
        manifest_lines = [
            f"{active_part.name}/{name}\n"
            for active_part in self._live()
            for name in Location(self.spark, self._folder(active_part)).names()
        ]
        Location(self.spark, f"{self.path}/{MANIFEST}").write("".join(manifest_lines))

    def _write_files(self, df: DataFrame, output_dir: str) -> None:
        require_columns(df, self.columns, self.path)
        writer = df.select(*self.columns).write
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(output_dir)

    def _read_files(self, parts: Sequence[Part]) -> DataFrame:
        # Spark reads even quoted values as null if they equal nullValue, so use a unique sentinel.
        reader = self.spark.read.schema(to_ddl(self.columns)).options(
            **_CSV_OPTIONS,
            nullValue=uuid.uuid4().hex,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        return reader.csv([self._folder(part) for part in parts])


def export_csv(
    df: DataFrame, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace the export at ``path`` and read it back with ``columns`` as the schema."""
    return CsvExport(df.sparkSession, path, columns or dict(df.dtypes)).replace(df)
