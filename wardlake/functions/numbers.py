"""Column expressions for ratios, aggregates and bucketing."""

from collections.abc import Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when


def decimal_lit(number: float | Decimal) -> Column:
    """Return a decimal literal, avoiding floating-point error in money and thresholds."""
    return lit(Decimal(str(number)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is zero."""
    return ratio(numerator * 100, denominator)


def mean(value: Column | str) -> Column:
    """Compute the mean from an exact sum. On decimals, ``avg`` keeps only four extra places."""
    return ratio(F.sum(value), count(value))


def total(value: Column | str) -> Column:
    """Return the sum, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs."""
    (condition, result), *remaining_cases = cases
    case_expr = when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def bucketize(
    value: Column, buckets: Sequence[tuple[float, Any]], overflow_label: Any
) -> Column:
    """Return the label of the first bucket whose upper bound is greater than ``value``.

    Values that fit no bucket get ``overflow_label``. Nulls stay null.
    """
    cases = [(value < upper_bound, label) for upper_bound, label in buckets]
    return first_match([*cases, (value.isNotNull(), overflow_label)])
