"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and the set of languages whose
lexicon contains it. Each line is one sequence, so learned transitions use context to disambiguate
words shared by several languages. Labels are only available per document, so the model is trained
on synthetic code-switched sequences built from documents in different languages.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardlake.llm.arrays import (
    distinct,
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    rehash,
    row_sums,
    run_offsets,
    to_lists,
    to_structs,
)
from wardlake.llm.chains import forward_backward
from wardlake.llm.tasks import map_texts
from wardlake.llm.training import Adagrad, balanced_sample, fit_on_executor
from wardlake.llm.words import TokenizedTexts

UNDETERMINED = "und"

_FEATURE_BITS = 16
_AFFIX_SIZES = (1, 2, 3, 4)
_NGRAM_SIZE = 3
_LEXICON_COUNT = 3

# Each training step uses a mini-batch of chains. A chain is made of single-language segments of up
# to _SEGMENT_WORDS words.
_TRAINING_STEPS = 120
_CHAINS_PER_BATCH = 96
_SEGMENTS_PER_CHAIN = 3
_SEGMENT_WORDS = 30

_RESULT_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: long, end: long, lang: string>>>"
)


class Lexicon(NamedTuple):
    """Frequent words, each with a hash of the set of languages that use it."""

    words: np.ndarray
    memberships: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """CRF emission weights (hashed feature x language) and transitions (language x language)."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the dominant ``lang``, its ``score`` and the language ``spans``.

        The score is the expected fraction of words in that language; ties are broken by name.
        A span is a run of words with its ``lang`` and its ``start`` and ``end`` in code points.
        Null texts and texts without letters are labelled ``und``, with score 0 and no spans.
        """
        return map_texts(self._identify, _RESULT_SCHEMA, text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        word_indices = np.flatnonzero(words.have_letters())
        unique_indices, vocab_ids = distinct(words.hashes[word_indices])
        features, feature_offsets = _extract_features(
            words, word_indices[unique_indices], self.lexicon
        )
        potentials = _compute_potentials(self.weights, features, feature_offsets).take(
            vocab_ids, axis=0
        )
        line_offsets = run_offsets(words.segments("")[word_indices])
        marginals, _ = forward_backward(
            potentials, np.exp(self.transitions), line_offsets
        )

        offsets = np.searchsorted(word_indices, words.offsets)
        lengths = np.diff(offsets)
        scores = (
            row_sums(marginals.astype(float), offsets) / np.maximum(lengths, 1)[:, None]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=1)
        runs = run_offsets(words.owners[word_indices], labels)
        start, end = words.spans(word_indices[runs[:-1]], word_indices[runs[1:] - 1])
        spans = to_structs(
            start=start, end=end, lang=lang_names.take(labels[runs[:-1]])
        )
        return to_structs(
            lang=lang_names.take(
                np.where(lengths > 0, scores.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(scores.max(axis=1), 1.0),
            spans=to_lists(spans, np.searchsorted(runs, offsets)),
        )


def train_language_model(
    docs: DataFrame, max_rows: int = 4_000, max_bytes: int = 2 << 20
) -> LanguageModel:
    """Train a language identification model on the ``text`` and non-null ``lang`` of ``docs``.

    The model is fitted on a balanced sample of at most ``max_rows`` documents and ``max_bytes``
    of text. If there are no labelled words, it predicts ``und`` for every text.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return fit_on_executor(
        balanced_sample(docs, labels, max_rows, max_bytes), fit_languages
    )


def fit_languages(texts: pa.Array, langs: np.ndarray) -> LanguageModel:
    """Fit the CRF with Adagrad, maximising the conditional likelihood of synthetic chains."""
    words = TokenizedTexts(texts)
    word_indices = np.flatnonzero(words.have_letters())
    lang_names, text_labels = np.unique(langs, return_inverse=True)
    word_indices = word_indices[
        np.argsort(text_labels[words.owners[word_indices]], kind="stable")
    ]
    lang_indices, labels = np.unique(
        text_labels[words.owners[word_indices]], return_inverse=True
    )
    languages = tuple(lang_names[lang_indices].tolist()) or (UNDETERMINED,)

    unique_indices, vocab_ids = distinct(words.hashes[word_indices])
    lexicon = _build_lexicon(
        words.hashes[word_indices[unique_indices]], vocab_ids, labels
    )
    features, feature_offsets = _extract_features(
        words, word_indices[unique_indices], lexicon
    )
    emission = Adagrad((1 << _FEATURE_BITS, len(languages)), rate=0.3, damping=1.0)
    transition = Adagrad((len(languages), len(languages)), rate=0.5, damping=1.0)
    rng = np.random.default_rng(0)
    one_hot = np.eye(len(languages), dtype=np.float32)
    feature_counts = np.diff(feature_offsets)
    language_offsets = run_offsets(labels)
    for _ in range(_TRAINING_STEPS if len(languages) > 1 else 0):
        positions, chain_offsets = _sample_chains(language_offsets, rng)
        sizes = feature_counts[vocab_ids[positions]]
        batch_features = features[
            concat_ranges(feature_offsets[vocab_ids[positions]], sizes)
        ]
        potentials = _compute_potentials(
            emission.weights, batch_features, sizes_to_offsets(sizes)
        )
        expected, expected_transitions = forward_backward(
            potentials, np.exp(transition.weights), chain_offsets
        )

        observed = one_hot[labels[positions]]
        successors = np.setdiff1d(np.arange(len(positions)), chain_offsets)
        transition.step(
            expected_transitions - observed[successors - 1].T @ observed[successors]
        )
        feature_indices, inverse = distinct(batch_features)
        gradients = np.repeat((expected - observed).T, sizes, axis=1)
        emission.step(
            np.column_stack([np.bincount(inverse, grad) for grad in gradients]),
            batch_features[feature_indices],
        )
    return LanguageModel(languages, lexicon, emission.weights, transition.weights)


def _build_lexicon(
    hashes: np.ndarray, vocab_ids: np.ndarray, labels: np.ndarray
) -> Lexicon:
    pairs, counts = np.unique(
        vocab_ids.astype(np.int64) << 32 | labels, return_counts=True
    )
    frequent_ids, frequent_labels = np.divmod(pairs[counts >= _LEXICON_COUNT], 1 << 32)
    offsets = run_offsets(frequent_ids)
    memberships = row_sums(rehash(frequent_labels.astype(np.uint64), 0), offsets)
    return Lexicon(hashes[frequent_ids[offsets[:-1]]], memberships)


def _extract_features(
    words: TokenizedTexts, word_indices: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices of each selected word as a ragged array."""
    lexicon_indices = lookup_indices(words.hashes[word_indices], lexicon.words)
    membership = np.append(lexicon.memberships, np.uint64(0))[lexicon_indices]
    fixed_features = np.column_stack(
        [membership, words.affixes(word_indices, _AFFIX_SIZES)]
    )
    ngrams, ngram_offsets = words.character_ngrams(word_indices, _NGRAM_SIZE)

    offsets = sizes_to_offsets(np.diff(ngram_offsets) + fixed_features.shape[1])
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[offsets[:-1, None] + np.arange(fixed_features.shape[1])] = fixed_features
    hashes[
        concat_ranges(offsets[:-1] + fixed_features.shape[1], np.diff(ngram_offsets))
    ] = ngrams
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32), offsets


def _compute_potentials(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    scores = np.column_stack(
        [row_sums(column.take(features), offsets) for column in weights.T]
    )
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def _sample_chains(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample chains from words grouped by language, returning a ragged array of positions."""
    lang_ids = rng.integers(
        len(offsets) - 1, size=_CHAINS_PER_BATCH * _SEGMENTS_PER_CHAIN
    )
    starts = rng.integers(offsets[lang_ids], offsets[lang_ids + 1])
    sizes = rng.integers(1, _SEGMENT_WORDS, size=len(starts), endpoint=True)
    sizes = np.minimum(sizes, offsets[lang_ids + 1] - starts)
    return concat_ranges(starts, sizes), sizes_to_offsets(sizes)[::_SEGMENTS_PER_CHAIN]
