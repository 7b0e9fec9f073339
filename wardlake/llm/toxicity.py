"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence's score is a logistic function of the weights of its words and their affixes, rescaled
to be zero when no feature matches. A document is toxic if any sentence is, so its score is the
noisy-or ``1 - (1 - LEAK) * prod(1 - sentence score)``. Since non-toxic sentences score exactly
zero, length alone never makes a document toxic.

Computations use hazards, ``-log(1 - score)``, which turn the noisy-or into a sum.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardlake.llm.arrays import (
    distinct,
    sizes_to_row_indices,
    lookup_indices,
    row_sums,
    run_offsets,
    to_lists,
    to_structs,
)
from wardlake.llm.tasks import map_texts, slice_batch
from wardlake.llm.training import Adagrad, balanced_sample, fit_on_executor
from wardlake.llm.words import TokenizedTexts

# Minimum scores for rejecting a document and for flagging a sentence, respectively.
THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.25

# Noisy-or leak: the probability that a document is toxic when all its sentences score zero.
LEAK = 0.005

_SENTENCE_ENDS = ".!?。！？"
_AFFIX_LENGTHS = (3, 4, 5, 6)
_BIAS = -2.0

# Gradients are huge until the model fits every toxic document, so step sizes are reset after that.
_TRAINING_STEPS = 300
_RESTART_STEP = 30

# Minimum ratio of a feature's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 2

# The sparsity penalty scales with the toxic example count, so a few near-duplicates cannot inflate
# a word's weight. The L2 penalty spreads weight across co-occurring toxic terms.
_PENALTY_PER_EXAMPLE = 0.001
_L2_PENALTY = 0.5

# Word weights below this are ignored, since they would accumulate over a very long text.
_WEAK_WEIGHT_THRESHOLD = 0.5

_RESULT_SCHEMA = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and affix features that indicate toxicity, with their weights."""

    features: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's toxicity ``score`` and its flagged ``sentences``.

        Each sentence has a ``start`` and ``end`` in code points and its own ``score``. A null or
        empty text scores ``LEAK`` and has no flagged sentences.
        """
        return map_texts(self._assess, _RESULT_SCHEMA, text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        features, word_ids = _hash_word_features(words)
        weights = np.append(self.weights, 0.0)[
            lookup_indices(features, self.features)
        ].sum(axis=1)
        weights[weights < _WEAK_WEIGHT_THRESHOLD] = 0
        offsets = run_offsets(words.segments(_SENTENCE_ENDS))
        hazards = _hazard(row_sums(weights[word_ids], offsets))
        doc_hazards = row_sums(hazards, np.searchsorted(offsets, words.offsets))

        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= SENTENCE_THRESHOLD)
        start, end = words.spans(offsets[flagged], offsets[flagged + 1] - 1)
        sentences = to_structs(start=start, end=end, score=scores[flagged])
        return to_structs(
            score=1 - (1 - LEAK) * np.exp(-doc_hazards),
            sentences=to_lists(
                sentences, np.searchsorted(offsets[flagged], words.offsets)
            ),
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train a model from ``labels``, which has a ``doc_id`` and a ``toxic`` flag of 1 or 0.

    The model is fitted on a balanced sample of at most ``max_rows`` documents and ``max_bytes``
    of text. If either class is missing, the model flags nothing as toxic.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("label")
    )
    return fit_on_executor(
        balanced_sample(docs, binary_labels, max_rows, max_bytes), fit_toxicity
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < threshold)


class _FeatureOccurrences(NamedTuple):
    """The feature and sentence index of each occurrence, and each sentence's document index."""

    feature: np.ndarray
    sentence: np.ndarray
    document: np.ndarray


def fit_toxicity(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Maximise the noisy-or likelihood of the labels, with sparse and non-negative weights."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    features = _select_toxic_features(texts, is_toxic)
    occurrences = _find_feature_occurrences(texts, features)
    optimizer = Adagrad(len(features), rate=1.0, damping=100.0)
    penalty = _PENALTY_PER_EXAMPLE * is_toxic.sum()
    for step in range(_TRAINING_STEPS):
        if step == _RESTART_STEP:
            optimizer.restart()
        weight_sums = np.bincount(
            occurrences.sentence, optimizer.weights[occurrences.feature]
        )
        hazards = np.bincount(
            occurrences.document, _hazard(weight_sums), len(texts)
        ) - np.log1p(-LEAK)
        doc_gradient = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        sentence_gradient = doc_gradient[occurrences.document] / (
            1 + np.exp(-_BIAS - weight_sums)
        )
        gradient = np.bincount(
            occurrences.feature, sentence_gradient[occurrences.sentence], len(features)
        )
        optimizer.step(
            gradient
            + penalty / (1 + optimizer.weights)
            + _L2_PENALTY * optimizer.weights
        )
        np.maximum(optimizer.weights, 0, out=optimizer.weights)
    is_active = optimizer.weights > 0
    return ToxicityModel(
        features[is_active], optimizer.weights[is_active].astype(float)
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _hash_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of feature hashes per distinct word, and the row index of every word."""
    unique_indices, word_ids = distinct(words.hashes)
    return (
        np.column_stack(
            [
                words.hashes[unique_indices],
                words.affixes(unique_indices, _AFFIX_LENGTHS),
            ]
        ),
        word_ids,
    )


def _select_toxic_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select features that are over-represented in toxic documents according to a G-test.

    The threshold comes from the Bayesian information criterion and grows with the sample size.
    Features that occur in only one toxic document are never selected.
    """
    features, toxic = _count_repeated_features(texts, is_toxic)
    clean = sum(
        np.append(counts, 0)[lookup_indices(features, clean_features)]
        for clean_features, counts in _iter_document_frequencies(texts, ~is_toxic)
    )
    toxic_total = is_toxic.sum()
    clean_total = (~is_toxic).sum()
    observed = (
        np.array([[toxic, toxic_total - toxic], [clean, clean_total - clean]]) + 1e-9
    )
    expected = (
        observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / len(is_toxic)
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    meets_min_lift = toxic / toxic_total >= _MIN_LIFT * clean / clean_total
    return features[(g_statistic > np.log(len(texts))) & meets_min_lift]


def _count_repeated_features(
    texts: pa.Array, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features found in multiple texts selected by ``mask``, with their document counts.

    Each chunk is merged into sorted totals immediately, to avoid storing a feature once per chunk.
    """
    features = np.empty(0, np.uint64)
    totals = np.empty(0, np.int32)
    for chunk_features, counts in _iter_document_frequencies(texts, mask):
        order = np.argsort(chunk_features)
        chunk_features = chunk_features[order]
        counts = counts[order]
        indices = np.searchsorted(features, chunk_features)
        is_new = indices == np.searchsorted(features, chunk_features, side="right")
        totals[indices[~is_new]] += counts[~is_new]
        features = np.insert(features, indices[is_new], chunk_features[is_new])
        totals = np.insert(totals, indices[is_new], counts[is_new])
    return features[totals > 1], totals[totals > 1]


def _iter_document_frequencies(
    texts: pa.Array, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield features and their document frequencies per chunk, for texts selected by ``mask``."""
    for chunk in slice_batch(texts):
        words = TokenizedTexts(texts[chunk].filter(mask[chunk]))
        hashes, word_ids = _hash_word_features(words)
        unique_indices, feature_ids = distinct(hashes.ravel())
        pairs = np.sort(
            (
                words.owners[:, None] << 32
                | feature_ids.reshape(hashes.shape)[word_ids]
            ).ravel()
        )
        yield hashes.ravel()[unique_indices], np.bincount(
            pairs[run_offsets(pairs)[:-1]] & 0xFFFFFFFF
        )


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> _FeatureOccurrences:
    parts, num_sentences = [], 0
    for chunk in slice_batch(texts):
        words = TokenizedTexts(texts[chunk])
        hashes, word_ids = _hash_word_features(words)
        feature_ids = lookup_indices(hashes, features)[word_ids]
        word, column = np.nonzero(feature_ids >= 0)
        sentence_offsets = run_offsets(words.segments(_SENTENCE_ENDS)[word])
        sentence = num_sentences + sizes_to_row_indices(np.diff(sentence_offsets))
        document = chunk.start + words.owners[word[sentence_offsets[:-1]]]
        parts.append(
            [
                indices.astype(np.int32)
                for indices in (feature_ids[word, column], sentence, document)
            ]
        )
        num_sentences += len(document)
    return _FeatureOccurrences(*map(np.concatenate, zip(*parts)))
