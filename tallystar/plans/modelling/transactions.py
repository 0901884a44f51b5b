"""Enrichment of ledger transactions with risk signals, dimension keys and measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import first_true_name, is_set
from tallystar.functions.signals import SignalThresholds, signal_flags, signal_mask
from tallystar.functions.steps import step_date
from tallystar.model import UNKNOWN_LOCATION
from tallystar.operators.facts import balance_measures, derive_facts
from tallystar.operators.history import build_version_timeline, with_version_as_of
from tallystar.operators.ledger import deduplicate_transactions, filter_money_movements
from tallystar.sources.feeds import TRANSACTION_FIELDS
from tallystar.sources.warehouse import Warehouse


def scored_transactions(
    spark: SparkSession,
    source: str,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
    min_signals: int = 1
) -> DataFrame:
    """Return each transaction's four risk signals with its scorecard and baseline fraud flags."""
    mask = F.col("mask")
    return deduplicate_transactions(
        Warehouse(spark, source)["ledger"],
        signal_mask(thresholds).alias("mask"),
        is_set("is_flagged_fraud").alias("baseline_flag"),
    ).select(
        "transaction_key",
        *signal_flags(mask),
        F.bit_count(mask).alias("signal_count"),
        (F.bit_count(mask) >= min_signals).alias("scorecard_flag"),
        "baseline_flag",
    )


def location_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up each transaction's location, using the unknown member if missing or unmatched."""
    tables = Warehouse(spark, source)
    is_matched = F.col("location_key").isNotNull()
    lookup_result = first_true_name(
        {"MATCHED": is_matched, "MISSING": F.col("location_id").isNull()}, "UNMATCHED"
    )
    return (
        deduplicate_transactions(tables["ledger"], "location_id")
        .join(
            tables["dim_location"],
            F.col("location_id") == F.col("location_key"),
            "left",
        )
        .select(
            "transaction_key",
            F.coalesce("location_key", F.lit(UNKNOWN_LOCATION)).alias("location_key"),
            "country_code",
            "country_name",
            "region_name",
            "city_name",
            (~is_matched | is_set("is_unknown_member")).alias("is_unknown_member"),
            lookup_result.alias("lookup_result"),
        )
    )


def account_key_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up sender and receiver versions as of each transaction date, or null if none is valid.

    Overlapping versions are resolved in the dimension first to prevent join fan-out.
    """
    tables = Warehouse(spark, source)
    ledger = tables["ledger"]
    date_range = ledger.agg(F.min(step_date()), F.max(step_date())).first()
    timeline = build_version_timeline(tables["dim_account"], *date_range).where(
        "is_valid"
    )
    transactions = deduplicate_transactions(
        ledger, step_date().alias("calendar_date"), "orig_id", "dest_id"
    )
    transactions = with_version_as_of(transactions, timeline, "orig_id", "orig")
    return with_version_as_of(transactions, timeline, "dest_id", "dest").select(
        "transaction_key",
        "calendar_date",
        F.col("orig.account_key").alias("orig_account_key"),
        F.col("orig.activity_band").alias("orig_activity_band"),
        F.col("dest.account_key").alias("dest_account_key"),
        F.col("dest.account_class").alias("dest_account_class"),
    )


def transaction_fact_build(spark: SparkSession, source: str) -> DataFrame:
    """Derive fact keys and measures for each ledger money movement with a mapped type."""
    tables = Warehouse(spark, source)
    transactions = (
        filter_money_movements(tables["ledger"]).select(*TRANSACTION_FIELDS).distinct()
    )
    facts = derive_facts(
        transactions, tables["dim_transaction_type"], tables["dim_location"]
    )
    return facts.select(
        "transaction_key",
        "date_key",
        "transaction_type_key",
        "location_key",
        "transaction_amount",
        *balance_measures(),
        "balance_drain_ratio",
        "is_fraud",
        "is_flagged_fraud",
        "is_account_emptied",
    )
