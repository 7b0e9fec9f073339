"""A token classifier, trained on annotated notes, that tags protected health information (PHI).

Each token is classified by logistic regression on its own features and those of its neighbours.
This distinguishes "Spoke with Ada Penrose" from "moved from Ada Penrose Hospital", and a surname
from a drug name. Features are hashed, so the saved model contains no note text.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from wardlake.functions.numbers import ratio
from wardlake.models.tokens import note_window, redact_tokens, running_totals, tokenize
from wardlake.operators.combine import union_all
from wardlake.session import create_literal_df, materialize
from wardlake.sources.schemas import to_ddl
from wardlake.sources.tables import Table

_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{M}]+"
_NEIGHBOUR_OFFSETS = {"before2": -2, "before": -1, "after": 1, "after2": 2}
_FEATURES = [
    "word",
    "shape",
    "ending",
    *(
        f"{kind}_{side}"
        for kind in ("word", "shape", "shape_and_word")
        for side in _NEIGHBOUR_OFFSETS
    ),
]

_NOTES_PER_VARIANT = 8

# One low-weight example per class keeps the fit defined when a class is missing from the notes.
_PRIOR_EXAMPLES = ({"label": 0, "weight": 0.02}, {"label": 1, "weight": 0.01})


class NoteTagger:
    """A trained tagger, stored as one row with an ``intercept`` and hashed feature ``weights``."""

    def __init__(self, weights: DataFrame):
        self._weights = weights

    @classmethod
    def train(
        cls, annotated: DataFrame, num_features: int = 1 << 17, steps: int = 20
    ) -> "NoteTagger":
        """Train on notes with ``note_id``, ``note_text`` and ``phi_spans`` columns.

        Increase ``num_features`` for a larger vocabulary to limit hash collisions,
        and ``steps`` (the maximum number of iterations) for more varied notes.
        """
        spark = annotated.sparkSession
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1e-5,
            standardization=False,
            maxIter=steps,
            tol=1e-4,
        )
        model = regression.fit(_build_training_examples(annotated, num_features))

        params = {
            "intercept": model.intercept,
            "weights": model.coefficients.toArray().tolist(),
        }
        weights_df = create_literal_df(
            spark, [params], "intercept float, weights array<float>"
        )
        return cls(materialize(weights_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NoteTagger":
        return cls(Table(spark, path).read())

    def save(self, path: str) -> None:
        Table(self._weights.sparkSession, path).replace(self._weights)

    def redact(
        self,
        notes: DataFrame,
        keys: Sequence[str] = ("note_id",),
        text_col: str = "note_text",
        markers: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Return each note's ``spans`` and ``<text_col>_redacted``; both are null for null text.

        Spans are half-open ranges of code point offsets.

        Rules can override the model through ``markers``: characters in the text that are hidden
        from the model and stripped from the output. A token is redacted if the values of the
        preceding markers have a positive sum, and kept if the sum is negative.
        """
        intercept, num_features = self._weights.select(
            "intercept", size("weights")
        ).first()
        tokens = _add_token_features(
            tokenize(notes, keys, text_col, markers or {}), keys
        )
        # Scoring with array lookups is several times faster than building a vector per token.
        # HashingTF buckets integers with the same Murmur3 hash as Spark SQL's hash function.
        weights = self._weights.select("weights").scalar()
        terms = (
            get(weights, pmod(F.hash(name), lit(num_features))) for name in _FEATURES
        )
        override = col("ruling")
        is_phi = when(override == 0, sum(terms, lit(intercept)) > 0).otherwise(
            override > 0
        )
        redacted = redact_tokens(tokens, keys, is_phi)
        return redacted.withColumnRenamed("redacted", f"{text_col}_redacted")


def evaluate_redaction(
    annotated: DataFrame, predicted: DataFrame
) -> dict[str, float | None]:
    """Compute character-level recall and precision on annotated notes, ignoring whitespace."""
    notes = annotated.join(predicted.select("note_id", "spans"), "note_id")
    labelled_spans = arrays_zip(col("phi_spans.span_start"), col("phi_spans.span_end"))
    span_cols = [labelled_spans, col("spans"), concat(labelled_spans, "spans")]
    counts = notes.agg(*(F.sum(_visible_characters(spans)) for spans in span_cols))
    n_true, n_pred, n_union = (col(name) for name in ("truth", "guess", "either"))
    overlap = n_true + n_pred - n_union
    metrics = ratio(overlap, n_true).alias("recall"), ratio(overlap, n_pred).alias(
        "precision"
    )
    return counts.toDF("truth", "guess", "either").select(*metrics).first().asDict()


def augment_notes(annotated: DataFrame) -> DataFrame:
    """Add uppercase, lowercase and name-only variants, each for a sample of the notes.

    The name-only variant is the note's first full name in "Last, First" format. Spans must stay
    valid, so a variant is dropped if case conversion changes its length.
    """
    text = col("note_text")
    names = transform(
        F.filter("phi_spans", lambda span: span["kind"] == "NAME"),
        lambda span: substring(
            text, span.span_start + 1, span.span_end - span.span_start
        ),
    )
    full_name = get(F.filter(names, lambda name: name.contains(" ")), 0)
    last_first = regexp_replace(full_name, r"(?s)\A(.*) (\S+)\z", "$2, $1")
    full_span = struct(lit(0), length(last_first), lit("NAME"))
    name_spans = array(full_span).cast(annotated.schema["phi_spans"].dataType)
    bucket = pmod(xxhash64("note_id"), lit(_NOTES_PER_VARIANT))
    recased = when(bucket == 0, upper(text)).when(bucket == 1, lower(text))
    has_same_length = length(recased) == length(text)
    variants = [
        annotated.select("note_id", "note_text", "phi_spans"),
        annotated.filter(has_same_length).select("note_id", recased, "phi_spans"),
        annotated.filter((bucket == 2) & last_first.isNotNull()).select(
            "note_id", last_first, name_spans
        ),
    ]
    return union_all(
        df.toDF("note_id", "note_text", "phi_spans").withColumn(
            "note_id", xxhash64("note_id", lit(index))
        )
        for index, df in enumerate(variants)
    )


def _visible_characters(spans: Column) -> Column:
    """Count the note's non-whitespace characters covered by at least one of ``spans``."""

    def add_span(acc: Column, span: Column) -> Column:
        start = greatest(span["span_start"], acc["reach"])
        end = greatest(span["span_end"], start)
        n_chars = regexp_count(
            substring("note_text", start + 1, end - start), lit(r"(?U)\S")
        )
        return struct(end.alias("reach"), (acc["count"] + n_chars).alias("count"))

    initial = struct(lit(0).alias("reach"), lit(0).alias("count"))
    return aggregate(sort_array(spans), initial, add_span)["count"]


def _add_token_features(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``running_totals`` and each of ``_FEATURES`` as a hash of its index and value."""
    token = col("token")
    # Fast path: most tokens are simple words or punctuation whose shape needs no regexp_replace.
    simple_shape = when(token.isin(".", ",", ":"), token).when(
        token.rlike(r"\A[A-Z]?[a-z]+\z"), when(token < "a", "Xx").otherwise("x")
    )
    masked = when(isnull("simple_shape"), regexp_replace(token, "[0-9]", "9"))
    lower_masked = regexp_replace("masked", _LOWERCASE_PATTERN, "x")
    token_features = {
        "word": F.hash(lower("masked")),
        "shape": F.hash(
            coalesce("simple_shape", regexp_replace(lower_masked, r"\p{Lu}+", "X"))
        ),
        "ending": F.hash(
            # Keep all but the last digit of a short number to distinguish ages over 89.
            when(
                col("masked").isin("99", "999"), expr("left(token, length(token) - 1)")
            ).otherwise(lower(substring("masked", -3, 3)))
        ),
    }
    context_features = {
        f"{kind}_{side}": lead(kind, offset, default=0).over(note_window(keys))
        for kind in ("word", "shape")
        for side, offset in _NEIGHBOUR_OFFSETS.items()
    }
    crosses = {
        f"shape_and_word_{side}": F.hash("shape", f"word_{side}")
        for side in _NEIGHBOUR_OFFSETS
    }
    hashed_features = {
        name: F.hash(lit(index), name) for index, name in enumerate(_FEATURES)
    }
    return (
        tokens.withColumn("simple_shape", simple_shape)
        .withColumn("masked", masked.otherwise(token))
        .withColumns(token_features)
        .withColumns(context_features | running_totals(keys))
        .withColumns(crosses)
        .withColumns(hashed_features)
    )


def _build_training_examples(annotated: DataFrame, num_features: int) -> DataFrame:
    """Return each distinct ``features`` and ``label`` pair, with its count as ``weight``."""
    keys = ["note_id"]
    spans = annotated.select(col("note_id").alias("span_note"), inline("phi_spans"))
    offset = col("end") - length("token")
    in_span = (col("note_id") == col("span_note")) & col("offset").between(
        col("span_start"), col("span_end") - 1
    )
    counts = (
        _add_token_features(tokenize(annotated, keys, "note_text", {}), keys)
        .withColumn("offset", offset)
        .filter(isnotnull("offset"))
        .join(spans, in_span, "left")
        .groupBy(*_FEATURES, isnotnull("span_note").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    prior_rows = [
        {**dict.fromkeys(_FEATURES, 0), **example} for example in _PRIOR_EXAMPLES
    ]
    prior_df = create_literal_df(
        annotated.sparkSession, prior_rows, to_ddl(dict(counts.dtypes))
    )
    terms = counts.unionByName(prior_df).withColumn("terms", array(*_FEATURES))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    examples = hashing_tf.transform(terms).select("features", "label", "weight")
    # Each training iteration runs one task per partition, so rebalance to avoid tiny partitions.
    return materialize(examples.hint("rebalance"))
