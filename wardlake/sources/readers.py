"""Batch and streaming readers that apply the input tables' declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, expr
from pyspark.sql.types import StructType

from wardlake.functions.numbers import first_match
from wardlake.sources.files import Location
from wardlake.sources.schemas import Entity, SchemaError, Source, require_columns
from wardlake.sources.tables import KEYED_FLAG, ChangeLog, Table

# Backfill in micro-batches that saturate a large cluster, so an interruption loses only one batch.
BULK_FILES = 10_000

# Substring of a part name that marks a full load, which supersedes all earlier parts.
_FULL_LOAD_MARKER = "-0000000000-"

# Sentinel SQL literal per data type, chosen never to occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\ufdd0absent'",
    "array<string>": "array('\ufdd0absent')",
    "bigint": "-8765432109876543210L",
    "date": "DATE '8765-04-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '8765-04-03 02:01:00.123456'",
}


class LogReloadedError(RuntimeError):
    """Raised when a stream's checkpoint predates a full reload of its change log."""


def source_path(data_dir: str, source: Source) -> str:
    """Return the path of the Parquet file or directory for ``source`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{source.name}.parquet"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so Spark's readers treat them literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet or a ``Table`` written by a job."""
    if Location(spark, f"{path}/{KEYED_FLAG}").exists():
        raise ValueError(
            f"a stream updates {path} by key, so only its own class can read it"
        )
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read ``source`` with its declared schema, from plain Parquet or a job-written ``Table``."""
    path = source_path(data_dir, source)
    return spark.read.schema(source.ddl).parquet(
        *(Table(spark, path).folders() or [path])
    )


def read_change_log(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read landed CDC files, failing if any of them is missing a column or has a type mismatch.

    Applying the declared schema alone would read a missing column as nulls, which would then
    overwrite the records' existing values.
    """
    changes = spark.read.option("mergeSchema", True).parquet(path)
    require_columns(changes, entity.columns, entity.name)
    if missing := _find_missing_columns(spark, path, entity).first():
        raise SchemaError(
            f"{entity.name}: {missing.column_name} is missing in {missing.file_path}"
        )
    return changes.select(*entity.columns)


def _find_missing_columns(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Return the ``file_path`` and first missing ``column_name`` of each file lacking a column.

    Spark fills a column missing from a file with its default, which is set to a sentinel here.
    """
    defaults = {name: _get_sentinel(dtype) for name, dtype in entity.columns.items()}
    schema = StructType.fromDDL(entity.ddl)
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": defaults[field.name]}
    missing = first_match(
        [(col(name) == expr(sql), name) for name, sql in defaults.items()]
    )
    df = spark.read.schema(schema).parquet(path)
    return (
        df.select("_metadata.file_path", missing.alias("column_name"))
        .dropna()
        .distinct()
    )


def _get_sentinel(dtype: str) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        precision, scale = map(int, decimal_match.groups())
        return f"-{'8' * (precision - scale)}.{'7' * scale}BD"
    return _MISSING_COLUMN_SENTINELS[dtype]


def read_stream(
    spark: SparkSession, path: str, source: Source, files_per_batch: int = BULK_FILES
) -> DataFrame:
    """Stream the Parquet files at ``path``, or its committed parts if it is a change log.

    Parts superseded by a full load are skipped. Processed rows cannot be retracted, so a later
    full load fails the stream, either while it is running or on restart.
    """
    reader = spark.readStream.schema(source.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    log = ChangeLog(spark, path)
    generation = log.generation()
    if log.exists():
        df = reader.parquet(
            f"{escape_glob_path(log.path)}/{_min_number_pattern(generation)}*"
        )
        file_path = col("_metadata.file_path")
        is_reload = file_path.contains(_FULL_LOAD_MARKER) & ~file_path.contains(
            f"/{generation:010d}{_FULL_LOAD_MARKER}"
        )
        df = df.filter(
            assert_true(~is_reload, _format_reload_error(source.name)).isNull()
        )
    elif Location(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a single file path.
        parent, separator, name = path.rpartition("/")
        df = reader.parquet(
            f"{escape_glob_path(parent)}{separator}{{{escape_glob_path(name)}}}"
        )
    else:
        df = reader.parquet(path)
    metadata = {"source": source.name, "generation": generation}
    return df.select(*source.columns).withMetadata(df.columns[0], metadata)


def pin_generation(stream: DataFrame, checkpoint_dir: str) -> None:
    """Record the change log generation in the checkpoint, raising if a different one is pinned."""
    metadata = stream.schema[0].metadata
    if "generation" in metadata:
        spark = stream.sparkSession
        generation = str(metadata["generation"])
        generation_dir = f"{checkpoint_dir}/generations/{metadata['source']}"
        if not (pinned := Location(spark, generation_dir).names()):
            Location(spark, f"{generation_dir}/{generation}").create()
        elif pinned != [generation]:
            raise LogReloadedError(_format_reload_error(metadata["source"]))


def _format_reload_error(name: str) -> str:
    return f"{name} was loaded anew since this stream began, so start it afresh in a new folder"


def _min_number_pattern(minimum: int) -> str:
    """Build a glob prefix matching every zero-padded ten-digit number >= ``minimum``."""
    digits = f"{minimum:010d}"
    greater = [
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    ]
    return f"{{{','.join([digits, *greater])}}}"
