"""Pack documents into fixed-length training sequences with little padding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from wardlake.llm.arrays import sizes_to_offsets, run_offsets
from wardlake.llm.differencing import pack_windows
from wardlake.llm.tasks import (
    release_memory,
    distribute_library,
    slice_batch,
    text_or_empty,
)
from wardlake.llm.tokens import ENCODE_BYTES, Vocabulary

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    pool_documents: int = 2048,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the tokens into sequences in chunks.

    Returns one row per chunk. ``ids`` holds ``length`` token ids as little-endian uint32 values,
    starting at ``start`` within the ``doc_tokens`` of ``doc_id`` and at ``offset`` within
    ``sequence_id``. Every token belongs to exactly one chunk, and a sequence has no gaps and at
    most ``capacity`` tokens.

    Documents are hash-partitioned into pools of about ``pool_documents`` or ``pool_bytes``, and
    each pool is packed by multiway differencing. Sequences therefore mix all sources, and the
    result is independent of the input partitioning. A null text is treated as empty and yields only
    ``end_id``. Rows with a null or duplicate ``doc_id`` are packed like any other, and an empty
    input produces no chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    distribute_library()
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    num_rows, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    num_pools = max(num_rows // pool_documents, (total_bytes or 0) // pool_bytes) + 1

    def pack_group(key: tuple[pa.Scalar], pool_docs: pa.Table) -> pa.Table:
        chunks = _pack_pool(
            pool_docs, vocabulary, end_id, capacity, key[0].as_py(), num_pools
        )
        release_memory()
        return chunks

    pooled = texts.withColumn("pool", pmod(xxhash64("doc_id", "text"), lit(num_pools)))
    return pooled.groupBy("pool").applyInArrow(pack_group, _CHUNK_SCHEMA)


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate chunks into ``sequence_id``, ``length`` and ``ids`` padded to ``capacity``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(sorted_chunks, lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(4, "little"))
    return chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        rpad(token_ids, 4 * capacity, padding).alias("ids"),
    )


def _pack_pool(
    docs: pa.Table,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    pool_id: int,
    num_pools: int,
) -> pa.Table:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = docs["text"].combine_chunks()
    encoder = vocabulary.encoder()
    encoded = [
        encoder.documents(texts[rows], end_id)
        for rows in slice_batch(texts, ENCODE_BYTES)
    ]
    ids, lengths = (np.concatenate(parts) for parts in zip(*encoded))
    ids = ids.astype("<u4", copy=False)

    chunks = pack_windows(lengths, capacity)
    starts = sizes_to_offsets(lengths)[chunks.document] + chunks.start
    packed_offsets = sizes_to_offsets(chunks.length)
    chunk_bytes = [
        ids[start : start + size].tobytes()
        for start, size in zip(starts, chunks.length)
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(chunks.document),
            "start": chunks.start,
            "length": chunks.length,
            "ids": pa.array(chunk_bytes, pa.binary()),
            "doc_tokens": lengths[chunks.document],
            "sequence_id": chunks.window * num_pools + pool_id,
            "offset": packed_offsets[:-1]
            - packed_offsets[run_offsets(chunks.window)[chunks.window]],
        }
    )
