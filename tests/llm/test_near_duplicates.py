"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, random_words, extract_latin_words
from tests.support import index_by_key, lower_skew_thresholds, values
from wardlake.llm import near_duplicates
from wardlake.llm.arrays import mix64, sizes_to_offsets
from wardlake.llm.darts import signatures, unit_strips
from wardlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def reference_clusters(texts):
    def count_shingles(text):
        words = extract_latin_words(text)
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    shingle_counts = [count_shingles(text) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and 5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def edited(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        (words[i],) = random_words(rng, 1)
    return words


def generate_near_duplicates(rng):
    """Generate star and tree clusters near the similarity threshold, plus overlapping texts."""
    base_words = random_words(rng, 150)
    passage = random_words(rng, 80)
    tree = [random_words(rng, 150)]
    for _ in range(70):
        tree.append(edited(rng, rng.choice(tree[-5:]), rng.randint(0, 4)))
    star = [edited(rng, base_words, rng.randint(1, 5)) for _ in range(70)]
    overlapping = [passage + random_words(rng, rng.randint(1, 40)) for _ in range(70)]
    prefix = random_words(rng, 44)
    at_threshold = [
        prefix,
        prefix + random_words(rng, 10),
        prefix + random_words(rng, 11),
    ]
    line = random_words(rng, 10)
    repetitive = [line * 2, line * 9, line * 10]
    texts = [
        " ".join(words)
        for words in tree + star + overlapping + at_threshold + repetitive
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("first", "second"), [([1], [4]), ([3, 1, 0, 2] * 9, [1, 1, 5, 2] * 9)]
)
@pytest.mark.parametrize("scale", [1, 500])
def test_signatures_estimate_weighted_jaccard_similarity(first, second, scale):
    weights = np.array([first, second]) * scale
    elements = mix64(np.arange(1, len(first) + 1, dtype=np.uint64))
    strips = np.concatenate([unit_strips(elements, row) for row in weights])
    signature_a, signature_b = signatures(
        strips, sizes_to_offsets(weights.sum(axis=1)), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("hot", [False, True])
def test_clusters_match_connected_components_of_similar_pairs(spark, monkeypatch, hot):
    if hot:
        lower_skew_thresholds(monkeypatch)
        monkeypatch.setattr(near_duplicates, "SLICE_MEMBERS", 4)
    texts = generate_near_duplicates(random.Random(hot))
    expected = reference_clusters(texts)
    assert 40 < len(set(expected.values())) < 160
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert index_by_key(clusters_df, "doc_id", "class_id") == expected


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(4)
    base_words = random_words(rng, 200)
    passage = random_words(rng, 100)
    duplicates = [
        base_words,
        *(edited(rng, base_words, rng.randint(1, 3)) for _ in range(999)),
    ]
    non_duplicates = [passage + random_words(rng, 25) for _ in range(1000)]
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    docs = documents(spark, enumerate(map(" ".join, duplicates + non_duplicates)))
    assert values(cluster_near_duplicates(docs), "class_id") == [0] * 1000 + list(
        range(1000, 2000)
    )
    assert sum(pair_counts) < 4 * 2000


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(5), 150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "!!!"),
        (4, "???"),
        (5, "Two words"),
        (6, "two, WORDS"),
    ]
    rows += [(7, long_text), (8, f"{long_text} more"), (9, "same id"), (9, "same id")]
    rows += [(10, "one"), (10, "other"), (11, "other"), (None, "one"), (None, "one")]
    docs = documents(spark, rows)
    cluster_ids = [
        cluster_id for _, cluster_id in values(cluster_near_duplicates(docs))
    ]
    assert cluster_ids == [None, None, 1, 1, 3, 4, 5, 5, 7, 7, 9, 9, 10, 10, 10]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, None, 1, 3, 4, 5, 7, 9, 10]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
