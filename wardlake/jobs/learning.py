"""Model training jobs. Each saves its model, outputs and metrics under a new ``folder``."""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    regexp_count,
    sha2,
    unhex,
    xxhash64,
)

from wardlake.functions import clock
from wardlake.functions.identifiers import REDACTED
from wardlake.functions.safe_harbor import SPAN_MARKERS, mark_safe_harbor
from wardlake.models.note_tagger import NoteTagger, evaluate_redaction, augment_notes
from wardlake.models.readmission_risk import (
    RiskModel,
    build_labelled_stays,
    evaluate_risk_scores,
)
from wardlake.models.spend_forecast import fit_spend_model, score_spend
from wardlake.operators.combine import union_with_label, union_all
from wardlake.operators.readmissions import READMISSION_DAYS
from wardlake.operators.skew import salted_join, spread
from wardlake.operators.spend import daily_credits
from wardlake.session import materialize
from wardlake.sources.files import Location
from wardlake.sources.tables import Table

logger = logging.getLogger(__name__)

# One in five annotated notes is held out to evaluate the tagger.
HOLDOUT_FOLDS = 5

SAFE_HARBOR_TRAINING_STEPS = 40


def _report_quality(
    spark: SparkSession, metrics: Mapping[str, float | None], folder: str
) -> None:
    Location(spark, f"{folder}/quality.json").create(json.dumps(metrics))
    logger.info("quality of %s: %s", folder, metrics)


def run_note_redaction_training(notes: DataFrame, folder: str) -> DataFrame:
    """Train a tagger, redact every note, and report recall and precision on held-out notes."""
    annotated = notes.filter(isnotnull("phi_spans"))
    is_holdout = col("note_id") % HOLDOUT_FOLDS == 0
    tagger = NoteTagger.train(annotated.filter(~is_holdout))
    tagger.save(f"{folder}/model")
    redacted = Table(notes.sparkSession, f"{folder}/notes").replace(
        tagger.redact(notes)
    )
    metrics = evaluate_redaction(annotated.filter(is_holdout), redacted)
    _report_quality(notes.sparkSession, metrics, folder)
    return redacted


def train_safe_harbor_tagger(tables: Sequence[DataFrame]) -> NoteTagger:
    """Train on the annotated notes in ``tables``, augmented with casing and name-order variants."""
    annotated = union_all(
        notes.filter(isnotnull("phi_spans")).select(
            xxhash64("note_id", lit(table_index)).alias("note_id"),
            "note_text",
            "phi_spans",
        )
        for table_index, notes in enumerate(tables)
    )
    return NoteTagger.train(augment_notes(annotated), steps=SAFE_HARBOR_TRAINING_STEPS)


def run_safe_harbor_training(
    tables: Mapping[str, DataFrame], folder: str
) -> NoteTagger:
    """Train and save a tagger, then evaluate it with the rules on each table's held-out notes."""
    is_holdout = col("note_id") % HOLDOUT_FOLDS == 0
    tagger = train_safe_harbor_tagger(
        [notes.filter(~is_holdout) for notes in tables.values()]
    )
    tagger.save(f"{folder}/model")
    for name, notes in tables.items():
        holdout = notes.filter(is_holdout & isnotnull("phi_spans"))
        redacted = _redact_with_rules_and_tagger(
            holdout, "note_id", "note_text", tagger
        )
        _report_quality(
            notes.sparkSession,
            evaluate_redaction(holdout, redacted),
            f"{folder}/{name}",
        )
    return tagger


def _redact_with_rules_and_tagger(
    df: DataFrame, key: str, text_column: str, tagger: NoteTagger
) -> DataFrame:
    marked = spread(df.select(key, text_column), [key]).withColumn(
        text_column, mark_safe_harbor(text_column)
    )
    return tagger.redact(marked, [key], text_column, SPAN_MARKERS)


def redact_free_text(
    tables: Mapping[str, DataFrame],
    tagger: NoteTagger,
    repetitive: Collection[str] = (),
) -> DataFrame:
    """Redact Safe Harbor identifiers from tables with two columns: a unique ID and free text.

    The tagger handles text the rules don't match, such as names and places without a cue. Tables
    listed in ``repetitive``, such as complaints, are deduplicated so that each distinct text is
    redacted only once. The original text is not returned.
    """

    def redact_rows(df: DataFrame, key: str) -> DataFrame:
        return _redact_with_rules_and_tagger(df, key, "text", tagger).drop("spans")

    def redact_table(name: str) -> DataFrame:
        records = (
            tables[name]
            .toDF("record_id", "text")
            .selectExpr("string(record_id)", "text")
        )
        if name not in repetitive:
            return redact_rows(records, "record_id")
        records = materialize(records.withColumn("digest", unhex(sha2("text", 256))))
        redacted_texts = redact_rows(
            records.select("digest", "text").distinct(), "digest"
        )
        return salted_join(
            records.drop("text"), redacted_texts, ["digest"], "left"
        ).drop("digest")

    count = regexp_count("text_redacted", lit(rf"\Q{REDACTED}\E")).cast("long")
    return union_with_label({name: redact_table(name) for name in tables}).withColumn(
        "redactions", count
    )


def train_and_score_spend_anomalies(
    metering: DataFrame, score_from: datetime, folder: str
) -> DataFrame:
    """Fit a spend model per warehouse on the days before ``score_from``, and score the rest.

    The scores are saved alongside the model.
    """
    is_training = col("start_time") < clock.midnight(score_from)
    model = fit_spend_model(daily_credits(metering.filter(is_training)))
    saved_model = Table(metering.sparkSession, f"{folder}/model").replace(model)
    scored = score_spend(daily_credits(metering.filter(~is_training)), saved_model)
    return Table(metering.sparkSession, f"{folder}/scores").replace(scored)


def train_and_score_readmission_risk(
    encounters: DataFrame,
    patients: DataFrame,
    train_before: datetime,
    score_from: datetime,
    as_of: datetime,
    folder: str,
) -> DataFrame:
    """Train on discharges before ``train_before``, and score those on or after ``score_from``.

    Metrics cover only the scored stays whose 30-day readmission window has closed by ``as_of``.
    """
    stays = materialize(build_labelled_stays(encounters, patients))
    discharge_date = col("discharge_date")
    model = RiskModel.train(
        stays.filter(discharge_date < clock.timestamp_lit(train_before))
    )
    model.save(stays.sparkSession, f"{folder}/model.json")
    scored = model.score(
        stays.filter(discharge_date >= clock.timestamp_lit(score_from))
    )
    is_window_closed = discharge_date < clock.midnight(
        as_of, days_back=READMISSION_DAYS
    )
    _report_quality(
        stays.sparkSession,
        evaluate_risk_scores(scored.filter(is_window_closed)),
        folder,
    )
    return scored
