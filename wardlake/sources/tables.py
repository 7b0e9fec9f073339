"""A Parquet sink with atomic writes.

Plain Parquet cannot be overwritten safely: a job that fails midway leaves neither the old data
nor the new. Each write therefore goes to its own directory and becomes visible only once a commit
marker of the same name exists in ``_commits``. Nothing is ever deleted; ``Table.superseded`` lists
the paths an operator can clean up once no reader uses them.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlake.sources.files import Location

# Marker file indicating that a table's parts may contain multiple versions of a key.
KEYED_FLAG = "_keyed"


@dataclass(frozen=True)
class Part:
    """A data directory covering table versions ``first`` through ``last``."""

    first: int
    last: int
    attempt: str

    @classmethod
    def named(cls, name: str) -> "Part":
        last, first, attempt = name.split("-")
        return cls(int(first), int(last), attempt)

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.attempt}"


class Table:
    """A directory of Parquet parts with atomic commits and snapshot reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known_schema: tuple[Part, StructType] | None = None

    def exists(self) -> bool:
        return bool(self._committed())

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(self._live())

    def folders(self) -> list[str]:
        """Return the active data directories, for tools that read the files directly."""
        return [self._folder(part) for part in self._live()]

    def superseded(self) -> list[str]:
        """Return the commit markers and data directories superseded by later writes."""
        committed_parts = self._committed()
        active_parts = set(_drop_superseded_parts(committed_parts))
        superseded_parts = [
            part for part in committed_parts if part not in active_parts
        ]
        return [
            *map(self._marker, superseded_parts),
            *map(self._folder, superseded_parts),
        ]

    def stage(self, df: DataFrame) -> Part:
        """Stage a full overwrite of the table, invisible to readers until it is committed."""
        return self._write_part(df, 0, self._next_number())

    def preview(self, part: Part) -> DataFrame:
        """Read a staged part so that it can be validated before the commit."""
        return self._scan([part])

    def commit(self, part: Part) -> None:
        """Create the commit marker that makes a staged part visible to readers."""
        Location(self.spark, self._marker(part)).create()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        part = self.stage(df)
        self.commit(part)
        return self.preview(part)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Concurrent appends from multiple jobs are safe."""
        version = self._next_number()
        if version == 1 and self._holds_plain_files():
            raise FileExistsError(
                f"an append would hide the Parquet files already in {self.path}"
            )
        self.commit(self._write_part(df, version, version))

    def append_new(
        self, df: DataFrame, keys: Sequence[str], among: Column | None = None
    ) -> None:
        """Deduplicate ``df`` by ``keys`` and append only new keys, so retries are idempotent.

        ``among`` filters the existing rows checked for duplicates, for example to recent ones.
        """
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
        new_df = df.withColumn("_copy", row_number).filter(col("_copy") == 1)
        if self.exists():
            existing_df = self.read() if among is None else self.read().filter(among)
            new_df = new_df.join(existing_df.select(*keys), list(keys), "left_anti")
        self.append(new_df.select(*df.columns))

    def _holds_plain_files(self) -> bool:
        return any(
            name.endswith(".parquet")
            for name in Location(self.spark, self.path).names()
        )

    def _committed(self) -> list[Part]:
        return [
            Part.named(name)
            for name in Location(self.spark, f"{self.path}/_commits").names()
        ]

    def _live(self) -> list[Part]:
        return _drop_superseded_parts(self._committed())

    def _next_number(self) -> int:
        return max((part.last for part in self._committed()), default=0) + 1

    def _folder(self, part: Part) -> str:
        return f"{self.path}/{part.name}"

    def _marker(self, part: Part) -> str:
        return f"{self.path}/_commits/{part.name}"

    def _write_part(self, df: DataFrame, first_version: int, last_version: int) -> Part:
        part = Part(first_version, last_version, uuid.uuid4().hex[:12])
        self._write_files(df, self._folder(part))
        self._known_schema = (part, df.schema)
        return part

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._read_files(parts)

    def _read_files(self, parts: Sequence[Part]) -> DataFrame:
        """Read with the latest part's schema, so columns added later are null in older rows."""
        cached = self._known_schema
        if cached is None or cached[0] != parts[-1]:
            cached = (
                parts[-1],
                self.spark.read.parquet(self._folder(parts[-1])).schema,
            )
            self._known_schema = cached
        return self.spark.read.schema(cached[1]).parquet(*map(self._folder, parts))


class ChangeLog(Table):
    """A table read by file streams, which ignore commit markers but skip hidden directories.

    Each part is therefore written to a hidden staging directory and moved into place on commit.
    """

    def generation(self) -> int:
        """Return the version of the latest full overwrite, or 0 if there has been none."""
        return next((part.last for part in self._live() if part.first == 0), 0)

    def commit(self, part: Part) -> None:
        folder = self._folder(part)
        Location(self.spark, self._hidden(folder)).move_to(Location(self.spark, folder))
        super().commit(part)

    def _next_number(self) -> int:
        """Return the next version, counting moved parts that a crash left without a marker."""
        prefixes = (
            name.partition("-")[0] for name in Location(self.spark, self.path).names()
        )
        return (
            max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0) + 1
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        super()._write_files(df, self._hidden(folder))

    def _hidden(self, folder: str) -> str:
        return f"{self.path}/_staged{folder.removeprefix(self.path)}"


def _drop_superseded_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the parts not superseded by another part, oldest first."""
    active_parts: list[Part] = []
    min_covered_version = None
    for part in sorted(parts, key=lambda part: (-part.last, part.first, part.attempt)):
        if min_covered_version is None or part.last < min_covered_version:
            active_parts.append(part)
            if part.first < part.last:
                min_covered_version = part.first
    return active_parts[::-1]


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys`` so lookups can skip most files using min/max statistics.

    Unlike hash bucketing, range partitioning splits a heavily skewed patient across several files.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df


def write_clustered(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` clustered by ``keys``, and return it."""
    return Table(df.sparkSession, path).replace(cluster_by_keys(df, keys))
