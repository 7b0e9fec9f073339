"""Commands for model training and scoring."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlake.cli.options import write_or_return
from wardlake.functions.clock import timestamp_lit, midnight
from wardlake.jobs import learning
from wardlake.models import spend_forecast
from wardlake.models.readmission_risk import RiskModel, build_labelled_stays
from wardlake.operators.periods import filter_since
from wardlake.operators.spend import daily_credits
from wardlake.plans.layers import Layers
from wardlake.sources import schemas
from wardlake.sources.readers import read_table
from wardlake.sources.schemas import METERING, PATIENTS


def train_tagger(spark: SparkSession, data: str, out: str) -> None:
    """Train a redaction model on annotated notes and save it to a new directory."""
    learning.run_note_redaction_training(
        Layers(spark, data).raw(schemas.CLINICAL_NOTES), out
    )


def train_safe_harbor(spark: SparkSession, data: str, out: str) -> None:
    """Train a Safe Harbor tagger on clinical and external notes and save it to a new directory."""
    learning.run_safe_harbor_training(Layers(spark, data).notes(), out)


def train_spend(
    spark: SparkSession, data: str, out: str, as_of: datetime, days: int = 7
) -> DataFrame:
    """Fit each warehouse's weekly spend seasonality, write recent scores and report anomalies."""
    metering = Layers(spark, data).raw(METERING)
    score_from = as_of - timedelta(days=days - 1)
    return learning.train_and_score_spend_anomalies(metering, score_from, out).filter(
        "is_anomaly"
    )


def score_spend(
    spark: SparkSession,
    data: str,
    model: str,
    as_of: datetime,
    days: int = 1,
    out: str | None = None,
) -> DataFrame | None:
    """Report spend anomalies in the last ``days`` days using a model from train-spend."""
    recent_metering = filter_since(
        Layers(spark, data).raw(METERING), midnight(as_of, days_back=days - 1)
    )
    scored = spend_forecast.score_spend(
        daily_credits(recent_metering), read_table(spark, model)
    )
    return write_or_return(scored.filter("is_anomaly"), out)


def train_readmission(
    spark: SparkSession,
    data: str,
    train_before: datetime,
    score_from: datetime,
    out: str,
    as_of: datetime,
) -> None:
    """Train a readmission risk model, score later discharges and save both to a new directory."""
    encounters, patients = map(
        Layers(spark, data).curated, (schemas.ENCOUNTERS, PATIENTS)
    )
    scored = learning.train_and_score_readmission_risk(
        encounters, patients, train_before, score_from, as_of, out
    )
    write_or_return(scored, f"{out}/scores")


def score_readmission(
    spark: SparkSession,
    data: str,
    model: str,
    score_from: datetime,
    out: str | None = None,
) -> DataFrame | None:
    """Score recent discharges with a model from train-readmission."""
    layers = Layers(spark, data)
    stays = build_labelled_stays(
        layers.curated(schemas.ENCOUNTERS), layers.curated(PATIENTS)
    )
    recent_stays = stays.filter(stays.discharge_date >= timestamp_lit(score_from))
    return write_or_return(RiskModel.load(spark, model).score(recent_stays), out)


COMMANDS = (
    train_tagger,
    train_safe_harbor,
    train_spend,
    score_spend,
    train_readmission,
    score_readmission,
)
