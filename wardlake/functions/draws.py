"""Deterministic random values derived from a seed and the row's key.

``rand()`` depends on the row's position in its partition. These expressions hash the row's key
instead, so results are reproducible across task retries and repartitioning.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from wardlake.functions.numbers import bucketize


def literal_at(values: Sequence[Any], index: Column) -> Column:
    """Return the element of ``values`` at the zero-based ``index``."""
    return get(lit(list(values)), index.cast("int"))


class RowRandom:
    """Deterministic per-row random value generator.

    Different labels give independent samples; reusing a label repeats the same sample.
    """

    def __init__(self, seed: int, *key_columns: Column | str):
        self._seed = seed
        self._identity = key_columns

    def integer(self, label: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return pmod(self._bits(label), lit(high - low + 1)) + low

    def digits(self, label: str, length: int) -> Column:
        """Return a random string of ``length`` digits."""
        return lpad(self.integer(label, 0, 10**length - 1).cast("string"), length, "0")

    def choice(self, label: str, values: Sequence[Any]) -> Column:
        """Sample one of ``values`` uniformly."""
        return literal_at(values, self.integer(label, 0, len(values) - 1))

    def weighted(self, label: str, probabilities: Mapping[Any, float]) -> Column:
        """Sample a key of ``probabilities``. The last key gets all remaining probability."""
        *values, last = probabilities
        uniform = shiftrightunsigned(self._bits(label), 11) / float(2**53)
        return bucketize(
            uniform, list(zip(accumulate(probabilities.values()), values)), last
        )

    def poisson(self, label: str, mean: float, low: int, high: int) -> Column:
        """Sample a Poisson count, clamped to the inclusive range ``low`` to ``high``."""
        pmf = [
            math.exp(-mean) * mean**count / math.factorial(count)
            for count in range(high + 1)
        ]
        probabilities = {count: pmf[count] for count in range(low, high + 1)}
        probabilities[low] = sum(pmf[: low + 1])
        return self.weighted(label, probabilities)

    def lots(self, label: str, size: int) -> Column:
        """Return an array that, modulo ``size``, is a random permutation of ``range(size)``."""
        ranks = (
            shiftrightunsigned(self._bits(f"{label} {index}"), 24)
            for index in range(size)
        )
        return sort_array(
            array(*(rank * size + index for index, rank in enumerate(ranks)))
        )

    def _bits(self, label: str) -> Column:
        return xxhash64(lit(f"{self._seed}/{label}"), *self._identity)
