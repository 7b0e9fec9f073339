"""Logistic regression model of 30-day readmission risk.

Features use only information available at discharge: the patient's age, the stay itself and the
encounters that began before it ended.
"""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    substring,
    timestamp_add,
    upper,
    when,
    year,
)

from wardlake.functions import clock
from wardlake.functions.clinical import is_discharged, is_stay
from wardlake.operators.readmissions import readmission_window
from wardlake.operators.skew import lookup_join, salted_join
from wardlake.operators.timeline import visit_timeline, count_visits_before
from wardlake.session import create_literal_df, materialize
from wardlake.sources.files import Location

LOOKBACK_DAYS = (30, 365)

# All weights are regularized equally, which keeps those of rare diagnoses near zero.
_REG_PARAM = 0.002

# Floating-point sums vary slightly between runs. Rounding the weights to this many decimals
# removes that noise, so the same input gives the same risk scores.
_WEIGHT_DECIMALS = 4


def build_labelled_stays(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return known patients' discharged stays with prior visit counts and a readmission label."""
    visits = encounters.select(
        "encounter_id",
        "patient_id",
        "encounter_date",
        "encounter_type",
        upper(substring("diagnosis_code", 1, 3)).alias("diagnosis"),
        when(is_stay() & is_discharged(), col("discharge_date")).alias(
            "discharge_date"
        ),
    )
    start = col("encounter_date")
    end = col("discharge_date")
    cutoffs = {
        "visits_ever": end,
        **{
            f"back_{days}": timestamp_add("DAY", lit(-days), end)
            for days in LOOKBACK_DAYS
        },
        **readmission_window(end),
    }
    stays = materialize(
        count_visits_before(visit_timeline(materialize(visits), cutoffs), cutoffs)
    )

    # A stay with reversed dates begins inside its own window, but is not its own readmission.
    self_match_count = when(
        (start > end) & (start < cutoffs["window_end"]), 1
    ).otherwise(0)
    birth_dates = patients.select("patient_id", "date_of_birth")
    return salted_join(stays, birth_dates, ["patient_id"]).select(
        *visits.columns,
        (year(end) - year("date_of_birth")).alias("age"),
        "visits_ever",
        *(
            (col("visits_ever") - col(f"back_{days}")).alias(f"visits_{days}")
            for days in LOOKBACK_DAYS
        ),
        (col("window_end") - col("window_start") > self_match_count).alias(
            "readmitted"
        ),
    )


def _diagnosis_category() -> Column:
    """Return the diagnosis category, or "none" for stays without a diagnosis."""
    return when(col("diagnosis") != "", col("diagnosis")).otherwise("none")


def _feature_columns() -> dict[str, Column]:
    nights = greatest(clock.days_between("encounter_date", "discharge_date"), lit(0))
    count_cols = ["visits_ever", *(f"visits_{days}" for days in LOOKBACK_DAYS)]
    features = {
        "decades_of_age": when(col("age").between(0, 110), col("age") / 10),
        "age_known": col("age").between(0, 110),
        "inpatient": col("encounter_type") == "INPATIENT",
        "log_nights": log1p(nights),
        **{f"log_{name}": log1p(name) for name in count_cols},
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


@dataclass(frozen=True)
class RiskModel:
    """A trained model, with a weight per three-character diagnosis category seen in training."""

    diagnoses: dict[str, float]
    weights: dict[str, float]
    intercept: float

    @classmethod
    def train(cls, stays: DataFrame) -> "RiskModel":
        """Fit on ``build_labelled_stays`` output. Learn only the base rate if a class is absent."""
        positives, count = stays.agg(count_if("readmitted"), F.count("*")).first()
        if positives in (0, count):
            return cls({}, {}, math.log((positives + 1) / (count - positives + 1)))

        features = _feature_columns()
        examples = stays.select(
            *(value.alias(name) for name, value in features.items()),
            _diagnosis_category().alias("category"),
            col("readmitted").cast("double").alias("label"),
        )
        stages = [
            StringIndexer(
                inputCol="category", outputCol="number", stringOrderType="alphabetAsc"
            ),
            OneHotEncoder(inputCol="number", outputCol="one_hot", handleInvalid="keep"),
            VectorAssembler(inputCols=[*features, "one_hot"], outputCol="features"),
            LogisticRegression(
                regParam=_REG_PARAM, standardization=False, maxIter=40, tol=1e-5
            ),
        ]
        indexer, *_, model = Pipeline(stages=stages).fit(examples).stages
        weights = [
            round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients
        ]
        diagnosis_weights = dict(zip(indexer.labels, weights[len(features) :]))
        intercept = round(model.intercept, _WEIGHT_DECIMALS)
        return cls(diagnosis_weights, dict(zip(features, weights)), intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        return cls(**json.loads(spark.read.text(path, wholetext=True).first().value))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to ``path``, which must not already exist."""
        Location(spark, path).create(json.dumps(asdict(self), indent=2))

    def score(self, stays: DataFrame) -> DataFrame:
        """Return the predicted ``risk`` and actual outcome of each ``build_labelled_stays`` row."""
        rows = [
            {"category": code, "shift": weight}
            for code, weight in self.diagnoses.items()
        ]
        weights_df = create_literal_df(
            stays.sparkSession, rows, "category string, shift double"
        )
        categorised = stays.withColumn("category", _diagnosis_category())
        features = _feature_columns()
        terms = (features[name] * weight for name, weight in self.weights.items())
        risk = 1 / (1 + exp(-sum(terms, coalesce("shift", lit(0.0)) + self.intercept)))
        return lookup_join(categorised, weights_df, ["category"], "left").select(
            "encounter_id",
            "patient_id",
            "discharge_date",
            "readmitted",
            risk.alias("risk"),
        )


def evaluate_risk_scores(scored: DataFrame) -> dict[str, float | None]:
    """Return the stay count, readmission count and ROC AUC (``None`` if undefined)."""
    positives, count = scored.agg(count_if("readmitted"), F.count("*")).first()
    predictions = scored.select("risk", col("readmitted").cast("double").alias("label"))
    compute_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate
    return {
        "stays": count,
        "readmitted": positives,
        "auc": compute_auc(predictions) if 0 < positives < count else None,
    }
