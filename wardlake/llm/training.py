"""Shared classifier training utilities: bounded sampling, held-out folds and an optimizer."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from wardlake.llm.tasks import release_memory, distribute_library, text_or_empty
from wardlake.session import materialize

Model = TypeVar("Model")

MAX_LABELS = 256


def is_in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Return whether a document's id hashes to ``fold``. A null id belongs to no fold."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``text`` and ``label``, up to ``max_rows`` documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label`` columns. Each label gets a roughly equal share, provided
    it has enough rows. Texts are deduplicated, so a large group of duplicates cannot dominate the
    sample. Null labels and empty texts carry no signal and are dropped, as is any text larger than
    a tenth of ``max_bytes``. Sampling depends only on the texts, not on their partitioning.
    """
    text = text_or_empty("text")
    texts_df = docs.select("doc_id", xxhash64(text).alias("digest"), text.alias("text"))
    eligible_df = materialize(
        texts_df.select("doc_id", "digest", octet_length("text").alias("size"))
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("digest", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        .filter(col("size").between(1, max_bytes // 10))
    )
    counts = eligible_df.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    if not counts:
        return eligible_df.select(lit("").alias("text"), "label")

    label_count = create_map(*map(lit, chain(*counts)))[col("label")]
    # Scale the hash to the row's approximate rank in a random ordering of its label's rows.
    approx_rank = shiftrightunsigned("digest", 11) / 2**53 * label_count
    sort_keys = [approx_rank, "digest", "label"]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    selected_df = (
        eligible_df.filter(approx_rank < 2 * max_rows + 100)
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(cumulative_window))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    sample_df = texts_df.join(broadcast(selected_df), ["doc_id", "digest"])
    return sample_df.select("text", "label").distinct()


def fit_on_executor(
    sample_df: DataFrame, fit: Callable[[pa.Array, np.ndarray], Model]
) -> Model:
    """Train a model by calling ``fit`` on a bounded sample's texts and labels, in a fixed order.

    Training runs in a single task, so only the model is collected to the driver.
    """

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> Model:
        texts, labels = pa.array([], pa.string()), []
        for batch in batches:
            texts = pa.concat_arrays([texts, batch["text"].cast(pa.string())])
            labels += batch["label"].to_pylist()
        return fit(texts, np.array(labels))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        model = fit_batches(batches)
        release_memory()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    distribute_library()
    sorted_df = sample_df.repartition(1).sortWithinPartitions(xxhash64("text"), "label")
    rows = sorted_df.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(rows[0].model) if rows else fit_batches([])


class Adagrad:
    """Gradient descent with per-weight step sizes that decay as squared gradients accumulate."""

    def __init__(self, shape: int | tuple[int, ...], rate: float, damping: float):
        self.weights = np.zeros(shape, np.float32)
        self._squares = np.full(shape, damping, np.float32)
        self._rate, self._damping = rate, damping

    def restart(self) -> None:
        """Reset the accumulated squared gradients, keeping the weights."""
        self._squares[:] = self._damping

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient step to the given ``rows`` of the weights, which must be distinct."""
        self._squares[rows] += gradient**2
        self.weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])
