"""Supervised fraud classifier with a time-based train/test split."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.signals import SIGNALS
from tallystar.operators.logistic import count_by_features, fit_logistic
from tallystar.plans.learning.features import extract_transaction_features
from tallystar.sources.literals import literal_rows
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse, open_target

MODEL = "fraud_model"
QUALITY = "fraud_model_quality"
BASE_RATE = "BASE_RATE"
REG_PARAM = 1e-5

# These features have 55,296 level combinations, which bounds the aggregated training set.
FEATURES = (
    "TYPE",
    *(signal.reason for signal in SIGNALS),
    "AMOUNT_FOR_SENDER",
    "WHOLE_TENS",
    "BALANCE_SHARE",
    "UNFAMILIAR_PLACE",
    "PASS_THROUGH",
    "PACE",
)

Coefficients = list[tuple[str, int, float]]


def fraud_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    train_until_step: int = 2520,
    retrain: bool = True,
) -> DataFrame:
    """Train on labels through ``train_until_step`` and predict fraud probability for later steps.

    The model is a logistic regression on the signals and sender history, with one coefficient per
    feature level. Coefficients are stored in ``fraud_model`` and reused when ``retrain`` is false.
    ``fraud_model_quality`` compares the ROC AUC of the model and the scorecard on the holdout
    period.
    """
    warehouse = open_target(spark, target)
    examples = materialize(
        extract_transaction_features(Warehouse(spark, source)["ledger"], FEATURES)
    )
    is_holdout = F.col("step") > train_until_step
    outputs = {}
    if retrain:
        coefficients = _fit(examples.where(~is_holdout & F.col("is_fraud").isNotNull()))
        outputs[MODEL] = literal_rows(
            spark, coefficients, "trait string, level int, points double"
        )
    else:
        coefficients = warehouse[MODEL].collect()
    scored = examples.where(is_holdout).withColumn(
        "fraud_probability", _probability(coefficients)
    )
    warehouse.publish(*warehouse.stage_all(outputs | {QUALITY: _evaluate_auc(scored)}))
    return scored.select("transaction_key", "is_fraud", "fraud_probability")


def _fit(examples: DataFrame) -> Coefficients:
    counts = count_by_features(examples, FEATURES, "is_fraud")
    if not counts.has_both_labels:
        fraud_count = counts.positives.sum()
        return [
            (
                BASE_RATE,
                0,
                math.log((fraud_count + 1) / (counts.rows.sum() - fraud_count + 1)),
            )
        ]
    indicators = {
        (feature, int(level)): column == level
        for feature, column in zip(FEATURES, counts.values.T)
        for level in np.unique(column[column > 0])
    }
    design_matrix = (
        np.array(list(indicators.values())).reshape(len(indicators), len(counts.rows)).T
    )
    intercept, weights = fit_logistic(counts._replace(values=design_matrix), REG_PARAM)
    return [
        (BASE_RATE, 0, intercept),
        *((*term, w) for term, w in zip(indicators, weights)),
    ]


def _probability(coefficients: Coefficients) -> Column:
    log_odds = F.lit(0.0)
    for feature, level, weight in coefficients:
        applies = F.lit(True) if feature == BASE_RATE else F.col(feature) == level
        log_odds += F.when(applies, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def _evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, counting ties as half. Each feature combination yields at most one score."""
    scores = scored.where(F.col("is_fraud").isNotNull()).select(
        "is_fraud",
        F.col("fraud_probability").alias("fraud_classifier"),
        F.col("signal_count").alias("four_signal_scorecard"),
    )
    is_fraud = F.col("is_fraud")
    positives = F.col("frauds")
    negatives = F.col("genuine")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("model").orderBy("score"))
        - negatives / 2
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scores.unpivot("is_fraud", None, "model", "score")
        .groupBy("model", "score")
        .agg(
            F.count_if(is_fraud).alias("frauds"), F.count_if(~is_fraud).alias("genuine")
        )
        .withColumn("wins", positives * negatives_below)
        .groupBy("model")
        .agg(
            F.sum(positives + negatives).alias("labelled_rows"),
            F.sum(positives).alias("total_frauds"),
            F.try_divide(F.sum("wins"), total_pairs).alias("area_under_roc"),
        )
    )
