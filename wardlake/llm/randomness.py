"""Randomness tests for tokens in Spark SQL, with false discovery rate (FDR) control.

A secret key is drawn uniformly from its encoding's alphabet; a word, path or identifier is not.
Four statistics, each standard normal for a random token, measure the difference: chi-squared for
symbol uniformity, runs of character classes, runs of vowels, and serial correlation.

These tests have little power on short tokens, so the usual hypotheses are reversed. The null
hypothesis is that a token is non-random, deviating from randomness by at least ``EFFECT_SIZE`` per
symbol. The sum of the squared statistics is then noncentral chi-squared, and a token's z-score is
the number of standard deviations by which it falls below the expected value. Only long tokens can
score highly. The Benjamini-Hochberg procedure sets a cutoff for each encoding and length bucket.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    floor,
    greatest,
    inline,
    instr,
    least,
    lit,
    log2,
    regexp_count,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from wardlake.llm.expressions import let

# Alphabets by encoding. A token's encoding is the first that contains all its characters.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "hex_upper": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64_url": string.digits + string.ascii_letters + "_-",
    "mixed": string.digits + string.ascii_letters + "+/_-",
}

EFFECT_SIZE = 0.8

# Z-scores are binned at this width, in standard deviations, and capped at _MAX_BIN.
_BIN_WIDTH = 0.05
_MAX_BIN = 160

_VOWELS = "aeiouAEIOU"
_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def score_randomness(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, ``stratum`` and z-score bin (``step``)."""
    length = F.length(token)

    def score_with_encoding(encoding: Column) -> Column:
        statistics = array(
            _uniformity_statistic(token, encoding["alphabet"]),
            _runs_statistic(token, _CHARACTER_CLASSES, encoding["classes"]),
            _runs_statistic(token, [_VOWELS], encoding["vowels"]),
            _serial_correlation(token, encoding["alphabet"]),
        )
        l2_norm = sqrt(_array_sum(statistics, lambda value: value * value))
        z_score = sqrt(EFFECT_SIZE**2 * length + 3) - l2_norm
        return struct(
            encoding["name"].alias("encoding"),
            concat_ws("/", encoding["name"], floor(2 * log2(length))).alias("stratum"),
            least(floor(z_score / _BIN_WIDTH), lit(_MAX_BIN)).alias("step"),
        )

    return let(_detect_encoding(token), score_with_encoding)


def compute_fdr_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return, per stratum, the lowest z-score bin at which a ``token`` is classified as random.

    Each distinct token counts as one test, regardless of its frequency. Only the histogram is
    collected to the driver, with at most 161 rows for each of about 500 strata.
    """
    histogram = (
        tokens.select("token")
        .distinct()
        .select(inline(array(score_randomness(col("token")))))
        .groupBy("stratum", greatest("step", lit(0)))
        .count()
    )
    counts_by_stratum = defaultdict(dict)
    for stratum, bin_index, count in histogram.collect():
        counts_by_stratum[stratum][bin_index] = count

    cutoffs = {}
    for stratum, counts in counts_by_stratum.items():
        num_tests, rank = sum(counts.values()), 0
        for bin_index in sorted(counts.keys() - {0}, reverse=True):
            rank += counts[bin_index]
            if (
                NormalDist().cdf(-bin_index * _BIN_WIDTH)
                <= false_discovery_rate * rank / num_tests
            ):
                cutoffs[stratum] = bin_index
    return cutoffs


def is_significant(score: Column, cutoffs: dict[str, int]) -> Column:
    """Return whether a token's randomness score meets the cutoff for its stratum."""
    if not cutoffs:
        return lit(False)
    cutoff = create_map(*map(lit, chain(*cutoffs.items())))[score["stratum"]]
    return coalesce(score["step"] >= cutoff, lit(False))


def _detect_encoding(token: Column) -> Column:
    def build_encoding_struct(name: str, alphabet: str) -> Column:
        return struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit(_class_collision_probabilities(alphabet, _CHARACTER_CLASSES)).alias(
                "classes"
            ),
            lit(_class_collision_probabilities(alphabet, [_VOWELS])).alias("vowels"),
        )

    return coalesce(
        *(
            when(~token.rlike(f"[^{alphabet}]"), build_encoding_struct(name, alphabet))
            for name, alphabet in ALPHABETS.items()
        )
    )


def _class_collision_probabilities(
    alphabet: str, classes: Sequence[str]
) -> list[float]:
    """Return the probabilities that two and three random symbols share a character class.

    Symbols outside ``classes`` form one additional class.
    """
    class_probs = [len(set(alphabet) & set(chars)) / len(alphabet) for chars in classes]
    return [
        sum(p**power for p in (*class_probs, 1 - sum(class_probs))) for power in (2, 3)
    ]


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def _uniformity_statistic(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared of the symbol counts as a z-score (Wilson-Hilferty)."""
    length = F.length(token)
    num_symbols = F.length(alphabet)
    sum_of_squares = _array_sum(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    chi_squared = sum_of_squares * num_symbols / length - length
    variance = 2 / (9 * (num_symbols - 1))
    return (cbrt(chi_squared / (num_symbols - 1)) - 1 + variance) / sqrt(variance)


def _runs_statistic(
    token: Column, classes: Sequence[str], collision_probs: Column
) -> Column:
    """Return the z-score of the number of transitions between character classes."""
    run_pattern = "|".join(
        f"[{chars}]+" for chars in (*classes, f"^{''.join(classes)}")
    )
    num_pairs = F.length(token) - 1.0
    p2 = collision_probs[0]
    p3 = collision_probs[1]
    variance = num_pairs * p2 * (1 - p2) + 2 * (num_pairs - 1) * (p3 - p2 * p2)
    return (regexp_count(token, lit(run_pattern)) - 1 - num_pairs * (1 - p2)) / sqrt(
        variance
    )


def _serial_correlation(token: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet positions."""
    num_pairs = F.length(token) - 1
    num_symbols = F.length(alphabet)
    centred_positions = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - (num_symbols + 1) / 2
    )
    sum_of_products = let(
        centred_positions,
        lambda positions: _array_sum(
            sequence(lit(1), num_pairs), lambda i: positions[i - 1] * positions[i]
        ),
    )
    return sum_of_products * 12 / (num_symbols * num_symbols - 1) / sqrt(num_pairs)
