"""Helpers for running this subpackage's NumPy code in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import wardlake
from wardlake.llm.arrays import sizes_to_offsets, run_offsets
from wardlake.session import new_work_dir
from wardlake.sources.files import Location

# Texts are processed in slices of about SLICE_BYTES, regardless of Spark's batch size. Each row
# counts ROW_BYTES of overhead on top of its text, which also bounds the rows per slice.
SLICE_BYTES = 1 << 19
ROW_BYTES = 512

_contexts_with_library = weakref.WeakSet()


def distribute_library() -> None:
    """Ship the library to the executors as a zip archive in the shared directory.

    Skipped if the library is running from an archive, as ``--py-files`` has already shipped it.
    """
    spark = SparkSession.active()
    sc = spark.sparkContext
    package_dir = Path(wardlake.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{new_work_dir(spark, package_dir.name)}.zip"
    Location(spark, archive_path).create(buffer.getvalue())
    sc.addPyFile(archive_path)
    _contexts_with_library.add(sc)


def slice_batch(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``slice_bytes`` plus its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // slice_bytes)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` as an Arrow UDF.

    ``func`` receives one slice of rows at a time, with null texts replaced by empty strings.
    """
    distribute_library()

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_batch(columns[0], slice_bytes)
        result = pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )
        release_memory()
        return result

    return arrow_udf(apply_in_slices, return_type)(text_or_empty(text), *extra_cols)


def get_stage_cache() -> weakref.WeakKeyDictionary:
    """Return this stage's worker-local cache, keyed by owner. The next stage evicts it."""
    task_context = TaskContext.get()
    return _get_cache_for_stage(task_context and task_context.stageId())


@lru_cache(maxsize=1)
def _get_cache_for_stage(stage: int | None) -> weakref.WeakKeyDictionary:
    return weakref.WeakKeyDictionary()


def release_memory() -> None:
    """Evict any earlier stage's cache and return unused memory to the operating system.

    The Arrow and NumPy allocators both retain freed memory, and Spark reuses Python workers across
    jobs. Without this, working memory would accumulate from one step to the next.
    """
    get_stage_cache()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_or_empty(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))
