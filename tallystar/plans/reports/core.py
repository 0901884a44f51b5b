"""The four core warehouse reports."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import MONEY
from tallystar.operators.reports import (
    band_exposure,
    compare_models,
    revenue_trend,
    top_days,
)
from tallystar.sources.warehouse import Warehouse


def fraud_scorecard(
    spark: SparkSession, source: str, *, min_signals: int = 1
) -> DataFrame:
    """Compare the recall and precision of the existing fraud flag and the signal scorecard.

    The scorecard predicts fraud when at least ``min_signals`` stored signals are set. Facts with no
    match in the signal dimension are excluded from both models, so both are evaluated on the same
    fraud cases.
    """
    warehouse = Warehouse(spark, source)
    return compare_models(
        warehouse["fact_transaction"], warehouse["dim_risk_signal"], min_signals
    )


def top_value_days(
    spark: SparkSession, source: str, *, top: int = 10, from_summary: bool = False
) -> DataFrame:
    """Return the top (day, transaction type) pairs by total amount. Ties share a rank and are kept.

    With ``from_summary``, read the stored daily summary instead of the transaction fact table.
    """
    ranked = top_days(Warehouse(spark, source), top, from_summary)
    return ranked.withColumn("total_amount", ranked["total_amount"].cast(MONEY))


def merchant_revenue_trend(
    spark: SparkSession, source: str, *, from_summary: bool = False
) -> DataFrame:
    """Return daily revenue across all merchants, with a moving average over seven revenue days.

    Days without revenue are skipped, not counted as zero. With ``from_summary``, read the stored
    merchant summary instead of the transaction fact table.
    """
    return revenue_trend(Warehouse(spark, source), from_summary)


def band_fraud_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Report fraud per sender activity band, for facts that reference a current account version.

    Facts that reference an expired version are excluded; ``band_fraud_exposure_as_of`` keeps them.
    """
    return band_exposure(Warehouse(spark, source))
