"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "count",
    "bucket",
    "class_id",
    "first",
    "pool",
    "label",
    "_position",
)

# Texts that tend to break splitting, encoding or offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!! ???",
    "12 345",
    "one",
    "It's  a\ttab,  wide　 space  \n and\x1c control\x85 sign.\r\n",
    "🙂 𝐀stral é İstanbul ΟΔΟΣ straße",
    "日本語のテキスト、空白なし。",
    "a <|endoftext|> b  <|startoftext|>.\x00",
]


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    """Generate random words. Two generated texts are very unlikely to share a word sequence."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def extract_latin_words(text: str | None) -> list[str]:
    """Split a Latin-script text into lowercase words."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame from (ID, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "theirs")
    records = [
        {"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in rows
    ]
    return make_df(spark, schema, records).coalesce(3)
