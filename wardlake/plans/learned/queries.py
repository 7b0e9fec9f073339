"""Queries that train a model on historical or labelled rows and run inference on the rest."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.clock import first_of_month
from wardlake.jobs import learning
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import new_work_dir
from wardlake.sources.schemas import CLINICAL_NOTES, ENCOUNTERS, METERING, PATIENTS


def learned_note_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger and return each note's predicted identifier spans and redacted text."""
    notes = Layers(spark, data_dir).raw(CLINICAL_NOTES)
    return learning.run_note_redaction_training(
        notes, new_work_dir(spark, "note-tagger")
    )


def safe_harbor_text_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact Safe Harbor identifiers from all notes and current chief complaints."""
    layers = Layers(spark, data_dir)
    notes = layers.notes()
    text_tables = {
        name: table.select("note_id", "note_text") for name, table in notes.items()
    }
    text_tables[ENCOUNTERS.name] = layers.current(ENCOUNTERS).select(
        "encounter_id", "chief_complaint"
    )
    tagger = learning.train_safe_harbor_tagger(list(notes.values()))
    return learning.redact_free_text(text_tables, tagger, repetitive=[ENCOUNTERS.name])


def learned_cost_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each warehouse's last seven days against the seasonality learned from earlier usage."""
    metering = Layers(spark, data_dir).raw(METERING)
    week_start = as_of - timedelta(days=6)
    return learning.train_and_score_spend_anomalies(
        metering, week_start, new_work_dir(spark, "spend-model")
    )


def readmission_risk_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score readmission risk for discharges in the current month and the previous two.

    Training ends one month before the scoring period starts to prevent label leakage.
    """
    layers = Layers(spark, data_dir)
    return learning.train_and_score_readmission_risk(
        layers.curated(ENCOUNTERS),
        layers.curated(PATIENTS),
        train_before=first_of_month(as_of, months_back=3),
        score_from=first_of_month(as_of, months_back=2),
        as_of=as_of,
        folder=new_work_dir(spark, "readmission-model"),
    )
