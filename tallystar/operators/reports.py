"""The four standard reports, computed from published or staged star schema tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.functions.decimals import (
    high_precision_percent,
    money_sum,
    percent,
    divide_and_round,
)
from tallystar.functions.flags import is_set
from tallystar.operators.facts import aggregate_facts, with_calendar_date
from tallystar.operators.summaries import DAY_KEY, revenue_by_merchant_version
from tallystar.sources.warehouse import Warehouse


def compare_models(
    facts: DataFrame, dim_risk_signal: DataFrame, min_signals: int = 1
) -> DataFrame:
    """Compute recall and precision for the baseline flag and the scorecard in a single scan."""
    is_fraud = is_set("is_fraud")
    models = {
        "baseline_control": is_set("is_flagged_fraud"),
        "four_signal_scorecard": F.col("signal_count") >= min_signals,
    }
    # Use sum instead of count so that every measure is null when there are no facts.
    model_metrics = [
        F.struct(
            F.lit(model).alias("model"),
            F.sum((prediction & is_fraud).cast("int")).alias("true_positives"),
            F.sum(is_fraud.cast("int")).alias("total_frauds"),
            F.sum(prediction.cast("int")).alias("predicted"),
        )
        for model, prediction in models.items()
    ]
    return (
        facts.join(dim_risk_signal, "risk_signal_key")
        .agg(F.array(*model_metrics).alias("models"))
        .select(F.inline("models"))
        .select(
            "model",
            "true_positives",
            "total_frauds",
            percent("true_positives", "total_frauds").alias("recall_pct"),
            percent("true_positives", "predicted").alias("precision_pct"),
        )
    )


def top_days(tables: Warehouse, top: int = 10, from_summary: bool = False) -> DataFrame:
    """Return the ``top`` (day, transaction type) pairs by total amount, including ties.

    The ranking window is unpartitioned, but its input is only one row per pair.
    """
    if from_summary:
        activity = tables["fact_daily_financial_activity"].withColumnRenamed(
            DAY_KEY, "date_key"
        )
    else:
        activity = tables["fact_transaction"].withColumns(
            {"transaction_count": F.lit(1), "total_amount": F.col("transaction_amount")}
        )
    return (
        with_calendar_date(activity, tables["dim_date"])
        .groupBy("calendar_date", "transaction_type_key")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            money_sum("total_amount").alias("total_amount"),
        )
        .join(tables["dim_transaction_type"], "transaction_type_key")
        .withColumn(
            "amount_rank", F.rank().over(Window.orderBy(F.desc("total_amount")))
        )
        .where(F.col("amount_rank") <= top)
        .select(
            "calendar_date",
            "type_name",
            "transaction_count",
            "total_amount",
            "amount_rank",
        )
        .orderBy("amount_rank", "calendar_date", "type_name")
    )


def revenue_trend(tables: Warehouse, from_summary: bool = False) -> DataFrame:
    """Compute daily merchant revenue and its moving average over a seven-row window."""
    if from_summary:
        summary = tables["fact_merchant_revenue"].withColumnRenamed(DAY_KEY, "date_key")
        revenue = with_calendar_date(summary, tables["dim_date"])
    else:
        gross_revenue = money_sum("transaction_amount").alias("gross_revenue")
        facts = tables["fact_transaction"]
        revenue = revenue_by_merchant_version(
            facts, tables, ["calendar_date"], gross_revenue
        )
    # The window is unpartitioned, but its input is only one row per day.
    week_window = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    moving_avg = divide_and_round("week_revenue", "week_days", DecimalType(32, 6))
    return (
        revenue.groupBy("calendar_date")
        .agg(money_sum("gross_revenue").alias("daily_revenue"))
        .withColumns(
            {
                "week_revenue": F.sum("daily_revenue").over(week_window),
                "week_days": F.count("*").over(week_window),
            }
        )
        .select(
            "calendar_date",
            "daily_revenue",
            moving_avg.alias("revenue_7day_moving_avg"),
        )
        .orderBy("calendar_date")
    )


def band_exposure(tables: Warehouse) -> DataFrame:
    """Compute fraud counts and rates by activity band for current sender account versions.

    Facts are pre-aggregated by sender before the join, which removes skew and deduplicates senders.
    """
    sender_key = F.col("orig_account_key").alias("account_key")
    sender_totals = aggregate_facts(tables["fact_transaction"], sender_key)
    return (
        sender_totals.join(
            tables["dim_account"].where(is_set("is_current_row")), "account_key"
        )
        .groupBy("activity_band")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("frauds").alias("fraud_txn_count"),
            high_precision_percent(F.sum("frauds"), F.sum("facts")).alias(
                "fraud_rate_pct"
            ),
        )
        .orderBy(F.desc("fraud_rate_pct"), "activity_band")
    )
