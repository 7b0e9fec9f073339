"""Pattern-based redaction of a text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_replace, trim, when

from wardlake.functions.identifiers import REDACTED, redact
from wardlake.sources.schemas import TEXT, require_columns

_NEVER_MATCH_PATTERN = "(?!)"


def _whole_word_pattern(name: Column) -> Column:
    """Build a case-insensitive, whole-word regex for ``name``. A blank name matches nothing."""
    escaped = regexp_replace(trim(name), r"\p{Punct}", r"\\$0")
    pattern = concat(lit(r"(?iu)(?<![\p{L}\[])"), escaped, lit(r"(?!\p{L})"))
    return when(trim(name) != "", pattern).otherwise(_NEVER_MATCH_PATTERN)


def redact_notes(
    df: DataFrame, text_column: str, name_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``<text_column>_redacted``. The original column is kept, so drop it before sharing.

    The built-in patterns only match names that follow a title. Values from ``name_columns``, such
    as the patient's own names, are redacted anywhere in the text.
    """
    require_columns(
        df, dict.fromkeys([text_column, *name_columns], TEXT), "table to redact"
    )
    redacted_text = redact(df[text_column])
    for name_column in name_columns:
        redacted_text = regexp_replace(
            redacted_text, _whole_word_pattern(df[name_column]), REDACTED
        )
    return df.withColumn(f"{text_column}_redacted", redacted_text)
