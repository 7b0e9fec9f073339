"""Detect benchmark contamination in training documents, including edited copies of test items.

Each item's rare word trigrams serve as seeds. A Bloom filter of the seeds selects candidate
passages around possible hits, so the full corpus is never shuffled. Passages are joined to items
on the seed, and each pair is scored with Smith-Waterman alignment.

Trigram rarity is estimated from the corpus frequencies of its words. Using the trigram's own
frequency would leave the most frequently leaked items without any seeds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log2,
    median,
    posexplode,
    size,
    when,
    xxhash64,
)

from wardlake.llm.alignment import MATCH, align
from wardlake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from wardlake.llm.bloom import BloomFilter
from wardlake.llm.tasks import map_texts, slice_batch, text_or_empty
from wardlake.llm.words import TokenizedTexts
from wardlake.operators.skew import (
    first_per_group,
    lookup_join,
    salted_join,
    anti_join_keys,
)
from wardlake.session import materialize

SEED_WORDS = 3

# A trigram is a seed if its surprisal is at least MIN_SEED_RARITY_BITS, if it is in the rarer half
# of its item, or if it is the rarest of SEED_SPACING consecutive trigrams, so that every excerpt
# contains a seed. Trigrams in more than MAX_ITEMS_PER_SEED items are dropped as boilerplate, unless
# they make up half of the item, as happens with variants of the same question.
MIN_SEED_RARITY_BITS = 28
SEED_SPACING = 6
MAX_ITEMS_PER_SEED = 4

# An alignment must score at least as much as MIN_WORDS matching words, or fully match a shorter
# item. A score equivalent to CONFIDENT_MATCH_WORDS is accepted regardless of item length.
MIN_WORDS = 8
CONFIDENT_MATCH_WORDS = 13

_PASSAGES_SCHEMA = (
    "array<struct<first_word: long, words: array<long>, "
    "hits: array<struct<seed: long, found_at: long>>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return a row per ``doc_id`` and ``item_id`` where the document contains the item's ``text``.

    ``score`` is the best alignment score as a fraction of an exact match's score. The match spans
    ``start_word`` to ``end_word`` (exclusive) in the document. Case and punctuation are ignored.
    The default ``min_score`` accepts a copy with a third of its words changed.

    Null texts and texts under three words never match. Duplicate rows add no results, rows that
    share an id (including null) are reported together, and either input may be empty.
    """
    items = _prepare_benchmark_items(benchmark)
    seeds = _select_seeds(items, docs)
    max_item_length = items.agg(F.max(size("item_words"))).first()[0] or 0
    passages = _find_candidate_passages(
        docs, BloomFilter.of(seeds.select("seed")), max_item_length * 3 // 2
    )

    # Each hit implies a start position for its item. Bucket these by half the item length so nearby
    # hits share a window, padded by the same amount on each side to allow for insertions.
    half_length = expr("length div 2")
    bucket_start = floor((col("found_at") - col("at")) / half_length) * half_length
    hits = passages.select("passage", inline("hits"))
    windows = materialize(
        salted_join(hits, seeds, ["seed"])
        .select(
            "passage",
            "item",
            greatest(bucket_start - half_length, lit(0)).alias("skipped"),
            "length",
        )
        .distinct()
    )
    window_words = F.slice(
        "words", (col("skipped") + 1).cast("int"), (5 * half_length + 2).cast("int")
    )
    candidate_pairs = salted_join(windows, items, ["item"]).join(
        passages.drop("hits"), "passage"
    )
    align_udf = arrow_udf(_align, "points long, start long, end long")
    aligned = candidate_pairs.select(
        "doc_id",
        "item_id",
        "length",
        (col("first_word") + col("skipped")).alias("origin"),
        align_udf("item_words", window_words).alias("best"),
    )

    length = col("length")
    word_score = col("best.points") / MATCH
    threshold = least(
        greatest(min_score * length, lit(MIN_WORDS)), lit(CONFIDENT_MATCH_WORDS), length
    )
    matches = materialize(aligned).filter(word_score >= threshold)
    scored = matches.select(
        "doc_id",
        "item_id",
        (word_score / length).alias("score"),
        (col("origin") + col("best.start")).alias("start_word"),
        (col("origin") + col("best.end")).alias("end_word"),
    )
    order = [desc("score"), asc("start_word"), asc("end_word")]
    return first_per_group(scored, ["doc_id", "item_id"], order)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is contaminated, preserving all columns."""
    matches = find_contamination(docs, benchmark, min_score)
    return anti_join_keys(docs, materialize(matches.select("doc_id").distinct()))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Extract each item's words and trigrams, deduplicate, and add the surrogate key ``item``."""
    parsed = map_texts(
        _parse_items, "item_words array<long>, trigrams array<long>", "text"
    )
    items = benchmark.select("item_id", parsed.alias("parsed")).select(
        "item_id", "parsed.*"
    )
    keyed_items = items.distinct().withColumn("item", xxhash64("item_id", "item_words"))
    return materialize(keyed_items)


def _select_seeds(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``seed`` with its ``item``, word offset ``at`` and item ``length``."""
    words = items.select(
        "item",
        size("item_words").alias("length"),
        posexplode(arrays_zip("item_words", "trigrams")).alias("at", "here"),
    ).select(
        "*", col("here.item_words").alias("word"), col("here.trigrams").alias("seed")
    )
    count_item_words = partial(
        _count_words, BloomFilter.of(words.select("word").distinct())
    )
    word_counts = materialize(
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(count_item_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 0

    item_window = Window.partitionBy("item")
    surprisal = log2((total_words + 1) / (coalesce("uses", lit(0)) + 1))
    trigrams = words.drop("here").filter(col("seed").isNotNull())
    items_per_seed = materialize(
        trigrams.groupBy("seed").agg(count_distinct("item").alias("items"))
    )
    words_with_counts = lookup_join(words.drop("here"), word_counts, ["word"], "left")
    candidate_seeds = (
        lookup_join(words_with_counts, items_per_seed, ["seed"], "left")
        .withColumn(
            "bits",
            F.sum(surprisal).over(
                item_window.orderBy("at").rowsBetween(0, SEED_WORDS - 1)
            ),
        )
        .withColumn(
            "limit",
            greatest(median("items").over(item_window), lit(MAX_ITEMS_PER_SEED)),
        )
        .filter(col("items") <= col("limit"))
    )
    return materialize(
        _filter_rarest_trigrams(candidate_seeds).select("seed", "item", "at", "length")
    )


def _filter_rarest_trigrams(trigrams: DataFrame) -> DataFrame:
    item_window = Window.partitionBy("item")
    leading_window = item_window.orderBy("at").rowsBetween(0, SEED_SPACING - 1)
    trailing_window = item_window.orderBy("at").rowsBetween(1 - SEED_SPACING, 0)
    rolling_max = when(
        count("*").over(leading_window) == SEED_SPACING,
        F.max("bits").over(leading_window),
    )
    cutoff = least(
        lit(MIN_SEED_RARITY_BITS),
        median("bits").over(item_window),
        F.min("peak").over(trailing_window),
    )
    return (
        trigrams.withColumn("peak", rolling_max)
        .withColumn("cutoff", cutoff)
        .filter("bits >= cutoff")
    )


def _find_candidate_passages(
    docs: DataFrame, seeds: BloomFilter, reach: int
) -> DataFrame:
    """Return the spans within ``reach`` words of possible seed hits, keyed by ``passage``."""
    passages_col = map_texts(
        partial(_extract_passages, seeds, reach), _PASSAGES_SCHEMA, "text"
    )
    passages = docs.select("doc_id", inline_outer(passages_col)).filter(
        col("first_word").isNotNull()
    )
    keyed_passages = passages.withColumn(
        "passage", xxhash64("doc_id", "first_word", "words")
    )
    return materialize(keyed_passages)


def _parse_items(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    trigrams, trigram_starts = words.ngrams(SEED_WORDS)
    return to_structs(
        item_words=to_lists(words.hashes.view(np.int64), words.offsets),
        trigrams=to_lists(
            trigrams.view(np.int64), np.searchsorted(trigram_starts, words.offsets)
        ),
    )


def _count_words(
    wanted: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of words that pass ``wanted``, counting all others under a null key."""
    for batch in batches:
        for row_slice in slice_batch(batch["text"]):
            hashes = TokenizedTexts(batch["text"][row_slice]).hashes.view(np.int64)
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            hit_indices = wanted.possible(unique_hashes)
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays(
                        [pa.array(unique_hashes[hit_indices]), pa.nulls(1, pa.int64())]
                    ),
                    "uses": np.append(
                        counts[hit_indices], len(hashes) - counts[hit_indices].sum()
                    ),
                }
            )


def _extract_passages(seeds: BloomFilter, reach: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    trigrams, trigram_starts = words.ngrams(SEED_WORDS)
    hit_indices = seeds.possible(trigrams.view(np.int64))
    hit_hashes = trigrams[hit_indices].view(np.int64)
    hit_positions = trigram_starts[hit_indices]

    hit_doc_indices = words.owners[hit_positions]
    group_offsets = run_offsets(
        hit_doc_indices, np.cumsum(np.diff(hit_positions, prepend=0) > 2 * reach)
    )
    doc_indices = hit_doc_indices[group_offsets[:-1]]
    starts = np.maximum(
        hit_positions[group_offsets[:-1]] - reach, words.offsets[doc_indices]
    )
    sizes = (
        np.minimum(
            hit_positions[group_offsets[1:] - 1] + reach, words.offsets[doc_indices + 1]
        )
        - starts
    )
    hits = to_structs(
        seed=hit_hashes,
        found_at=hit_positions - np.repeat(starts, np.diff(group_offsets)),
    )
    passages = to_structs(
        first_word=starts - words.offsets[doc_indices],
        words=to_lists(
            words.hashes[concat_ranges(starts, sizes)].view(np.int64),
            sizes_to_offsets(sizes),
        ),
        hits=to_lists(hits, group_offsets),
    )
    return to_lists(passages, np.searchsorted(doc_indices, np.arange(len(texts) + 1)))


def _align(items: pa.Array, windows: pa.Array) -> pa.Array:
    return to_structs(**align(items, windows)._asdict())
