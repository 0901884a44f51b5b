"""Dimension rows derived from the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.accounts import ActivityBandThresholds
from tallystar.functions.flags import first_true_name, is_set
from tallystar.functions.signals import SignalThresholds, signal_mask
from tallystar.model import DIM_ACCOUNT
from tallystar.operators import dimensions
from tallystar.operators.ledger import deduplicate_transactions, filter_money_movements
from tallystar.sources.warehouse import Warehouse


def calendar_extension(spark: SparkSession, source: str) -> DataFrame:
    """Return the missing hourly ``dim_date`` rows for the ledger's date range, in whole days."""
    tables = Warehouse(spark, source)
    hours = dimensions.calendar_hours(dimensions.ledger_days(tables["ledger"]))
    return hours.join(tables["dim_date"], "step_number", "left_anti").select(
        *hours.columns
    )


def transaction_type_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Return attributes and transaction counts for each type code in the ledger or type dimension.

    Codes must match exactly. A code missing from the dimension is marked UNMAPPED, never inferred.
    """
    tables = Warehouse(spark, source)
    type_counts = (
        deduplicate_transactions(tables["ledger"], "type_code")
        .groupBy("type_code")
        .agg(F.count("*").alias("transaction_count"))
    )
    is_mapped = F.col("transaction_type_key").isNotNull()
    status = first_true_name(
        {"UNMAPPED": ~is_mapped, "UNUSED": F.col("transaction_count").isNull()},
        "MAPPED",
    )
    return type_counts.join(tables["dim_transaction_type"], "type_code", "full").select(
        "type_code",
        status.alias("status"),
        "transaction_type_key",
        "type_name",
        "fund_direction",
        "counterparty_class",
        F.when(is_mapped, is_set("is_fraud_capable")).alias("is_fraud_capable"),
        F.when(is_mapped, is_set("is_revenue_bearing")).alias("is_revenue_bearing"),
        F.zeroifnull("transaction_count").alias("transaction_count"),
    )


def account_profiles(
    spark: SparkSession,
    source: str,
    *,
    bands: ActivityBandThresholds = ActivityBandThresholds()
) -> DataFrame:
    """Build an account dimension from the ledger with sent and received totals, class and band."""
    ledger = filter_money_movements(Warehouse(spark, source)["ledger"])
    transactions = deduplicate_transactions(
        ledger, "step", "amount", "orig_id", "dest_id"
    )
    versions = dimensions.build_initial_account_versions(
        dimensions.account_totals(transactions), bands
    )
    attribute_columns = [
        name for name in DIM_ACCOUNT.attributes if name != "account_id"
    ]
    return dimensions.with_new_account_keys(versions, ["account_id"]).select(
        "account_id", *attribute_columns
    )


def risk_signal_combinations(
    spark: SparkSession,
    source: str,
    *,
    thresholds: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Return all 16 risk signal combinations with score, tier and ledger transaction count."""
    mask = signal_mask(thresholds).alias("risk_signal_key")
    combination_counts = (
        deduplicate_transactions(Warehouse(spark, source)["ledger"], mask)
        .groupBy("risk_signal_key")
        .agg(F.count("*").alias("transaction_count"))
    )
    combinations = dimensions.risk_signals(spark).join(
        combination_counts, "risk_signal_key", "left"
    )
    return combinations.withColumn(
        "transaction_count", F.zeroifnull("transaction_count")
    )
