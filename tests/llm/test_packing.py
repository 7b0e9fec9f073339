"""Test that packing preserves all tokens, respects sequence capacity and keeps padding low."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import index_by_key, values
from wardlake.llm.differencing import partition_balanced, pack_windows
from wardlake.llm.packing import pack_documents, build_padded_sequences


def reference_differencing(sizes, num_subsets):
    """Return the subset sums produced by the standard Karmarkar-Karp differencing method."""
    partitions = [[0] * (num_subsets - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


@pytest.mark.parametrize("ways", [1, 2, 7, 40])
def test_partition_balanced_matches_karmarkar_karp(ways):
    sizes = np.random.default_rng(ways).integers(1, 10**9, 60)
    assert sorted(
        np.bincount(partition_balanced(sizes, ways), sizes)
    ) == reference_differencing(sizes, ways)


@given(lengths=st.lists(st.integers(1, 50), max_size=40), capacity=st.integers(1, 20))
@settings(max_examples=300, deadline=None, database=None)
def test_packs_each_token_once_within_window_capacity(lengths, capacity):
    pieces = pack_windows(np.array(lengths, int), capacity)
    positions = [
        (doc, start + i)
        for doc, start, length, _ in zip(*pieces)
        for i in range(length)
    ]
    assert sorted(positions) == [
        (doc, i) for doc, size in enumerate(lengths) for i in range(size)
    ]
    assert all(
        0 < num_tokens <= capacity
        for num_tokens in np.bincount(pieces.window, pieces.length)
    )
    assert all(pieces.length > 0)


@pytest.mark.parametrize("length", [700, 1025, 2047])
def test_padding_is_under_one_percent_for_edge_case_lengths(length):
    num_windows = pack_windows(np.full(2048, length), 2048).window.max() + 1
    assert num_windows < length * 1.01


def test_packed_sequences_preserve_document_token_ids(spark, vocabulary, plain_ids):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randrange(90))) for _ in range(300)),
    ]
    texts.append(" ".join(random_words(rng, 30_000)))
    docs = documents(spark, enumerate(texts))
    options = {"end_id": 1, "capacity": 128, "pool_documents": 100}
    pieces_df = pack_documents(docs, vocabulary, **options).checkpoint()
    assert values(pieces_df) == values(
        pack_documents(docs.repartition(5), vocabulary, **options)
    )

    ids_by_document = defaultdict(list)
    bytes_by_sequence = defaultdict(bytes)
    for piece in pieces_df.orderBy("start").collect():
        assert (
            piece.start == len(ids_by_document[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        ids_by_document[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_document == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    token_counts = {(doc_id, len(ids)) for doc_id, ids in ids_by_document.items()}
    assert set(values(pieces_df, "doc_id", "doc_tokens")) == token_counts
    for piece in pieces_df.orderBy("offset").collect():
        assert 4 * piece.offset == len(bytes_by_sequence[piece.sequence_id])
        bytes_by_sequence[piece.sequence_id] += piece.ids
    assert index_by_key(
        build_padded_sequences(pieces_df, 9, 128), "sequence_id", "ids"
    ) == {
        sequence_id: ids + b"\x09\0\0\0" * (128 - len(ids) // 4)
        for sequence_id, ids in bytes_by_sequence.items()
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    pieces_df = pack_documents(
        documents(spark, [(None, None), (1, "a"), (1, "a")]), vocabulary, 1
    )
    assert values(pieces_df, "doc_id", "length", "sequence_id") == [
        (None, 1, 0),
        (1, 2, 0),
        (1, 2, 0),
    ]
    assert pack_documents(documents(spark, []), vocabulary, 1).isEmpty()
