"""Column expressions for cleaning, parsing and hashing text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    right,
    sha2,
    struct,
    to_json,
    trim,
    upper,
    when,
)

_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Spark's default JSON formats truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def trim_upper(value: Column | str) -> Column:
    """Trim leading and trailing spaces (but not tabs) and convert to upper case."""
    return upper(trim(value))


def trim_lower(value: Column | str) -> Column:
    """Trim leading and trailing spaces (but not tabs) and convert to lower case."""
    return lower(trim(value))


def mask_except_last_four(prefix: str, value: Column | str) -> Column:
    """Return ``prefix`` followed by up to four trailing characters of ``value``."""
    return concat(lit(prefix), right(value, lit(4)))


def patient_name() -> Column:
    """Concatenate the first and last name, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name").alias("patient_name")


def parse_finite_number(column: str) -> Column:
    """Parse a finite double, or return null. A plain cast would also accept ``7d`` and ``NaN``."""
    text = col(column)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def pseudonymize(value: Column | str, secret_key: str) -> Column:
    """Return a keyed SHA-256 hash of an ID.

    Equal IDs remain joinable, but linking a pseudonym to its ID requires ``secret_key``.
    """
    if not secret_key:
        raise ValueError(
            "pseudonyms need a key, or anyone could recompute them from the ids"
        )
    return sha2(concat(lit(secret_key), value), 256)


def row_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of column names and values. Nulls and empty strings hash differently."""
    fields = (f"`{name}`" for name in sorted(columns))
    return sha2(to_json(struct(*fields), _LOSSLESS_JSON_OPTIONS), 256)
