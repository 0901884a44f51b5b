"""Scorecard weight estimation from fraud labels."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import is_set
from tallystar.functions.signals import SIGNAL_COLUMNS
from tallystar.operators.logistic import count_by_features, fit_logistic
from tallystar.sources.literals import literal_rows
from tallystar.sources.warehouse import Warehouse


def scorecard_weight_fit(
    spark: SparkSession, source: str, *, penalty: float = 5e-5
) -> DataFrame:
    """Estimate each signal's fraud odds ratio with L2-regularised logistic regression.

    Minimises mean log loss plus ``penalty`` times the squared weights; the intercept is not
    penalised. Facts without a 0/1 label are excluded. The result is empty unless both labels occur.
    """
    tables = Warehouse(spark, source)
    examples = (
        tables["fact_transaction"]
        .where(F.col("is_fraud").cast("int").isin(0, 1))
        .join(tables["dim_risk_signal"], "risk_signal_key")
        .select(*(is_set(flag).alias(flag) for flag in (*SIGNAL_COLUMNS, "is_fraud")))
    )
    counts = count_by_features(examples, SIGNAL_COLUMNS, "is_fraud")
    terms = []
    if counts.has_both_labels:
        intercept, weights = fit_logistic(counts, penalty)
        terms.append(("intercept", math.exp(intercept), int(counts.rows.sum())))
        terms += zip(
            SIGNAL_COLUMNS,
            map(math.exp, weights),
            (counts.rows @ counts.values).tolist(),
        )
    return literal_rows(
        spark, terms, "term string, odds_ratio double, rows_with_term bigint"
    )
