"""Test that decontamination detects verbatim and edited benchmark items and keeps clean rows."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import make_df, lower_skew_thresholds, values
from wardlake.llm import bloom
from wardlake.llm.alignment import align
from wardlake.llm.decontamination import drop_contaminated, find_contamination


def reference_alignment(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            diagonal = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[i] - 1))
        best_score = max(best_score, *row)
    return best_score


def benchmark(spark, rows):
    records = [
        {"item_id": item_id, "text": text, "doc_id": 5} for item_id, text in rows
    ]
    return make_df(spark, "item_id long, text string, doc_id long", records)


def test_alignment_matches_smith_waterman():
    rng = random.Random(1)
    items, passages = (
        [rng.choices(range(5, 10), k=rng.randrange(size)) for _ in range(300)]
        for size in (12, 30)
    )
    alignments = align(
        *(pa.array(sequences, pa.list_(pa.int64())) for sequences in (items, passages))
    )
    for item, passage, score, start, end in zip(items, passages, *alignments):
        assert (
            score
            == reference_alignment(item, passage)
            == reference_alignment(item, passage[start:end])
        )


@pytest.mark.parametrize("strained", [False, True])
def test_find_contamination_matches_brute_force_alignment(spark, monkeypatch, strained):
    if strained:
        lower_skew_thresholds(monkeypatch)
        monkeypatch.setattr(bloom, "MAX_BITS", 64)
    rng = random.Random(2)
    items = [random_words(rng, size) for size in (6, 15, 24, 40, 60)]

    def apply_random_edits(words, rate):
        """Apply a deletion, substitution or insertion at each word with probability ``rate``."""
        edits = (lambda word: [], lambda word: ["other"], lambda word: [word, "added"])
        result = []
        for word in words:
            result += rng.choice(edits)(word) if rng.random() < rate else [word]
        return result

    leaks = [
        apply_random_edits(item, rate)
        for item in items
        for rate in (0, 0, 0.1, 0.2, 0.3)
    ]
    leaks += [
        items[4][20:33],
        items[4][20:32],
        items[1] + items[2],
        items[3][::-1],
        [],
        [],
    ]
    texts = [
        random_words(rng, rng.randrange(150)) + leak + random_words(rng, 30)
        for leak in leaks
    ]
    expected = [
        (doc_id, item_id, raw_score / (2 * len(item)))
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (raw_score := reference_alignment(item, words))
        >= min(max(len(item), 16), 26, 2 * len(item))
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(", ".join(words).upper() for words in texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    rows = values(matches_df)
    assert len(expected) > 20 and [row[:3] for row in rows] == expected
    for doc_id, item_id, score, start, end in rows:
        item = items[item_id]
        assert reference_alignment(item, texts[doc_id][start:end]) == round(
            score * 2 * len(item)
        )


def test_detects_frequent_item_but_ignores_shared_template(spark):
    rng = random.Random(3)
    template = " ".join(random_words(rng, 14))
    items = [f"{template} {' '.join(random_words(rng, 20))}" for _ in range(10)]
    texts = [f"{i} {items[0] if i < 900 else template}" for i in range(1000)]
    docs = documents(spark, enumerate(texts))
    matches_df = find_contamination(docs, benchmark(spark, enumerate(items)))
    assert values(matches_df, "doc_id", "item_id") == [(i, 0) for i in range(900)]


def test_unseen_variant_matches_all_near_duplicate_items(spark):
    question = " ".join(
        [*random_words(random.Random(5), 15), "{}", *random_words(random.Random(6), 15)]
    )
    benchmark_df = benchmark(spark, [(i, question.format(i)) for i in range(10)])
    matches_df = find_contamination(
        documents(spark, [(1, question.format(99))]), benchmark_df
    )
    assert values(matches_df, "item_id") == list(range(10))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(4)
    item, long_text = (" ".join(random_words(rng, size)) for size in (30, 100_000))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "one"),
        (21, "one"),
    ]
    contaminated_rows = [
        (30, f"{long_text} {item}"),
        (31, item),
        (31, item),
        (None, item),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark_df = benchmark(
        spark, [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "one")]
    )
    expected_pairs = [
        (doc_id, item_id) for doc_id in (None, 30, 31) for item_id in (None, 1)
    ]
    assert (
        values(find_contamination(docs, benchmark_df), "doc_id", "item_id")
        == expected_pairs
    )
    assert values(drop_contaminated(docs, benchmark_df)) == values(
        documents(spark, clean_rows)
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "three plain words")]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
