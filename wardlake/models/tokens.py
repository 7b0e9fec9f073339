"""Tokenize notes into one row per token and reassemble them with selected tokens redacted.

A token is a URL, a word or number with its inner punctuation, or a single symbol. Notes are
repartitioned before tokenization to avoid shuffling the far more numerous token rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

from wardlake.functions.identifiers import REDACTED
from wardlake.operators.skew import spread

_WHITE_SPACE = " \t\n\x0b\f\r"
_ALPHANUMERIC = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"[{_ALPHANUMERIC}](?:[{_ALPHANUMERIC}'./@_+%-]*[{_ALPHANUMERIC}])?"


def note_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by note and ordered by token position."""
    return Window.partitionBy(*keys).orderBy("position")


def tokenize(
    notes: DataFrame, keys: Sequence[str], text_col: str, markers: Mapping[str, int]
) -> DataFrame:
    """Return each ``token`` with its 1-based ``position`` and the inputs to ``running_totals``.

    Every note also has a row at position 0 with a null token and the full ``note`` as bytes.
    ``markers`` maps characters that are stripped from the text to their values.
    """
    marker_chars = "".join(markers)
    delimiters = rf"\s{marker_chars}"
    # A piece is a token plus its leading delimiters, so cumulative piece lengths give the offsets.
    piece_pattern = (
        rf"\G[{delimiters}]*+(?:https?://[^{delimiters}]*[\w/]|{_WORD_PATTERN}|\S)"
    )
    pieces = regexp_extract_all(coalesce(text_col, lit("")), lit(piece_pattern), 0)
    has_markers = reduce(or_, map(col("piece").contains, markers), lit(False))
    stripped = (
        regexp_replace("piece", f"[{marker_chars}]", "") if markers else col("piece")
    )
    marker_sum = sum(
        (length("piece") - length(replace("piece", lit(marker)))) * value
        for marker, value in markers.items()
    )
    is_token = col("position") > 0
    # Sort the notes first so that tokens are emitted in the order downstream windows need.
    return (
        spread(notes.select(*keys, text_col), keys)
        .sortWithinPartitions(*keys)
        .select(
            *keys,
            posexplode(concat(array(text_col), pieces)).alias("position", "piece"),
        )
        .withColumn("has_marks", has_markers)
        .withColumn("plain", when(col("has_marks"), stripped).otherwise(col("piece")))
        .select(
            *keys,
            "position",
            when(~is_token, col("plain").cast("binary")).alias("note"),
            when(is_token, ltrim("plain", lit(_WHITE_SPACE))).alias("token"),
            length("plain").alias("piece_length"),
            octet_length("plain").alias("piece_bytes"),
            when(col("has_marks"), marker_sum).otherwise(0).alias("piece_marks"),
        )
    )


def running_totals(keys: Sequence[str]) -> dict[str, Column]:
    """Return columns for a token's end offset (code points and bytes) and preceding marker sum.

    Add them together with other columns over ``note_window`` so they are computed in one pass.
    """

    def cumulative_sum(column: str) -> Column:
        window = note_window(keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(when(col("position") > 0, col(column))).over(window)

    return {
        "end": cumulative_sum("piece_length").cast("int"),
        "end_byte": cumulative_sum("piece_bytes").cast("int"),
        "ruling": cumulative_sum("piece_marks"),
    }


def redact_tokens(
    tokens: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Redact tokens matching ``condition``, returning each note's ``spans`` and ``redacted`` text.

    Adjacent tokens merge into one span. A symbol is not identifying, so it is only redacted if the
    next token also matches. Each group holds one note's spans, so note length bounds its size.
    """
    hit, position = col("hit"), col("position")
    follows_hit = lag(hit).over(note_window(keys)).eqNullSafe(position - 1)
    precedes_hit = lead(hit).over(note_window(keys)).eqNullSafe(position + 1)
    is_word = col("token").rlike(f"[{_ALPHANUMERIC}]")
    boundaries = {
        "opens": hit.isNotNull() & ~follows_hit,
        "closes": hit.isNotNull() & ~precedes_hit,
    }
    flagged_tokens = (
        tokens.withColumn("hit", when((position > 0) & condition, position))
        .filter(hit.isNotNull() | (position == 0))
        .withColumn("hit", when(is_word | precedes_hit, hit))
        .withColumns(boundaries)
    )

    def collect_offsets(boundary_col: str, offset: Column) -> Column:
        return sort_array(collect_list(when(col(boundary_col), offset)))

    notes = flagged_tokens.groupBy(*keys).agg(
        first("note", ignorenulls=True).alias("note"),
        collect_offsets("opens", col("end") - length("token")).alias("span_start"),
        collect_offsets("closes", col("end")).alias("span_end"),
        collect_offsets("opens", col("end_byte") - octet_length("token")).alias(
            "cut_from"
        ),
        collect_offsets("closes", col("end_byte")).alias("cut_to"),
    )
    # Pass the note as a lambda argument: a column would be copied on every read, once per span.
    redacted = transform(array("note"), _apply_redactions)[0]
    has_text = isnotnull("note")
    return notes.select(
        *keys,
        when(has_text, arrays_zip("span_start", "span_end")).alias("spans"),
        when(has_text, redacted).alias("redacted"),
    )


def _apply_redactions(note: Column) -> Column:
    """Redact spans by byte offset, since code point offsets require scanning from the start."""
    retained_segments = zip_with(
        array_prepend("cut_to", 0),
        array_append("cut_from", length(note)),
        lambda start, end: substring(note, start + 1, end - start).cast("string"),
    )
    return array_join(retained_segments, REDACTED)
