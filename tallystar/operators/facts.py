"""Derive transaction facts from ledger rows and filter facts by their dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.decimals import money_sum, divide_and_round
from tallystar.functions.flags import is_set
from tallystar.functions.signals import (
    SignalThresholds,
    is_account_emptied,
    signal_mask,
    stored_signal_mask,
)
from tallystar.functions.steps import date_key, step_date, step_hour
from tallystar.model import FACT_TRANSACTION, MONEY, RATIO, UNKNOWN_LOCATION

FACT_COLUMN_RENAMES = {
    "amount": "transaction_amount",
    "orig_before": "orig_balance_before",
    "orig_after": "orig_balance_after",
    "dest_before": "dest_balance_before",
    "dest_after": "dest_balance_after",
}


def balance_measures() -> dict[str, Column]:
    """Return expressions for each side's balance delta and its variance from the expected change.

    Requires the fact's amount and balance columns and the transaction type's ``fund_direction``.
    A variance of 0 means that the side reconciles.
    """
    amount = F.col("transaction_amount")
    signed_amount = F.when(F.col("fund_direction") == "IN", -amount).otherwise(amount)
    orig_delta = F.col("orig_balance_after") - F.col("orig_balance_before")
    dest_delta = F.col("dest_balance_after") - F.col("dest_balance_before")
    return {
        "orig_balance_delta": orig_delta,
        "dest_balance_delta": dest_delta,
        "orig_ledger_variance": orig_delta + signed_amount,
        "dest_ledger_variance": dest_delta - signed_amount,
    }


def derive_facts(
    transactions: DataFrame, dim_type: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Add date, type and location keys and all measures to ledger rows with a mapped type.

    Measures that overflow their type become null. Unmatched locations use the unknown member.
    """
    types = dim_type.select("type_code", "transaction_type_key", "fund_direction")
    derived_columns = {
        "date_key": date_key(step_date(), step_hour()),
        "location_key": F.coalesce("location_key", F.lit(UNKNOWN_LOCATION)),
        **{
            name: measure.try_cast(MONEY)
            for name, measure in balance_measures().items()
        },
        "balance_drain_ratio": divide_and_round(
            "transaction_amount", "orig_balance_before", RATIO
        ),
    }
    location_matches = F.col("location_id") == F.col("location_key")
    return (
        transactions.join(types, "type_code")
        .join(dim_location.select("location_key"), location_matches, "left")
        .withColumn("is_account_emptied", is_account_emptied())
        .withColumnsRenamed(FACT_COLUMN_RENAMES)
        .withColumns(derived_columns)
    )


def with_signal_key(
    transactions: DataFrame, dim_risk_signal: DataFrame, thresholds: SignalThresholds
) -> DataFrame:
    """Add ``risk_signal_key`` by looking up each ledger row's signal bitmask in the dimension."""
    signal_keys = dim_risk_signal.groupBy(
        stored_signal_mask().alias("signal_mask")
    ).agg(F.min("risk_signal_key").alias("risk_signal_key"))
    return transactions.withColumn("signal_mask", signal_mask(thresholds)).join(
        signal_keys, "signal_mask"
    )


def with_calendar_date(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add ``calendar_date``, dropping facts whose ``date_key`` is not in the date dimension."""
    return facts.join(dim_date.select("date_key", "calendar_date"), "date_key")


def get_partition_days(df: DataFrame) -> set[int]:
    """Return the fact table's day partitions for the ``date_key`` values in ``df``."""
    return {
        day
        for (day,) in df.selectExpr(FACT_TRANSACTION.layout.day).distinct().collect()
    }


def filter_by_type_flag(facts: DataFrame, dim_type: DataFrame, flag: str) -> DataFrame:
    """Return the facts whose transaction type has ``flag`` set."""
    flagged_types = dim_type.where(is_set(flag)).select("transaction_type_key")
    return facts.join(flagged_types, "transaction_type_key", "left_semi")


def aggregate_facts(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the fact count, ``amount``, ``frauds`` and ``fraud_amount`` per key.

    Aggregating before a join leaves one row per key, which avoids skew from hot keys.
    """
    is_fraud = is_set("is_fraud")
    return facts.groupBy(*keys).agg(
        F.count("*").alias("facts"),
        money_sum("transaction_amount").alias("amount"),
        F.count_if(is_fraud).alias("frauds"),
        money_sum("transaction_amount", is_fraud).alias("fraud_amount"),
    )


def find_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return duplicate transaction keys, with their row count in ``copies``."""
    counts = facts.groupBy("transaction_key").agg(F.count("*").alias("copies"))
    return counts.where(F.col("copies") > 1)
