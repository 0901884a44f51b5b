"""Audits of foreign keys, derived measures and balances, which the constraints do not cover."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar import model
from tallystar.functions.accounts import (
    explode_transaction_sides,
    is_merchant,
    side_name,
)
from tallystar.functions.decimals import count_sum, money_sum
from tallystar.functions.flags import any_of
from tallystar.operators.facts import balance_measures, aggregate_facts
from tallystar.operators.history import latest_version_value
from tallystar.operators.ledger import deduplicate_transactions
from tallystar.operators.ordering import key_range_bucket, with_distributed_lag
from tallystar.sources.literals import literal_rows
from tallystar.sources.warehouse import Warehouse

FOREIGN_KEYS = {
    "date_key": model.DIM_DATE,
    "transaction_type_key": model.DIM_TRANSACTION_TYPE,
    "orig_account_key": model.DIM_ACCOUNT,
    "dest_account_key": model.DIM_ACCOUNT,
    "risk_signal_key": model.DIM_RISK_SIGNAL,
    "location_key": model.DIM_LOCATION,
}


def orphan_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report null counts and orphan rows, amounts and frauds for each fact table foreign key.

    The fact table is scanned once and aggregated to one row per key value before any join.
    """
    tables = Warehouse(spark, source)
    measures = ["transaction_amount", "is_fraud"]
    fact_keys = tables["fact_transaction"].unpivot(
        measures, list(FOREIGN_KEYS), "fact_column", "key"
    )
    key_totals = aggregate_facts(fact_keys, "fact_column", "key")
    dimension_keys = (
        tables[spec.name].select(
            F.lit(column).alias("fact_column"), F.col(*spec.key).alias("key")
        )
        for column, spec in FOREIGN_KEYS.items()
    )
    foreign_key_names = literal_rows(
        spark, [(name,) for name in FOREIGN_KEYS], "fact_column string"
    )
    is_orphan = F.col("key").isNotNull()
    return (
        key_totals.join(
            reduce(DataFrame.union, dimension_keys), ["fact_column", "key"], "left_anti"
        )
        .unionByName(foreign_key_names, allowMissingColumns=True)
        .groupBy("fact_column")
        .agg(
            count_sum("facts", ~is_orphan).alias("null_rows"),
            count_sum("facts", is_orphan).alias("orphan_rows"),
            F.count("key").alias("orphan_keys"),
            money_sum("amount", is_orphan).alias("orphan_amount"),
            count_sum("frauds", is_orphan).alias("orphan_frauds"),
        )
    )


def derived_measure_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return stored balance deltas and ledger variances that differ from the recomputed values."""
    tables = Warehouse(spark, source)
    expected = balance_measures()
    comparisons = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.col(name).alias("stored_value"),
            value.cast(DecimalType(20, 2)).alias("expected_value"),
        )
        for name, value in expected.items()
    ]
    return (
        tables["fact_transaction"]
        .join(tables["dim_transaction_type"], "transaction_type_key")
        .where(
            any_of(~F.col(name).eqNullSafe(value) for name, value in expected.items())
        )
        .select("transaction_key", F.inline(F.array(*comparisons)))
        .where(~F.col("stored_value").eqNullSafe(F.col("expected_value")))
    )


def account_totals_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts whose latest stored totals differ from fact totals across all versions."""
    tables = Warehouse(spark, source)
    sides = explode_transaction_sides(
        account_key=("orig_account_key", "dest_account_key")
    )
    version_totals = (
        tables["fact_transaction"]
        .select("transaction_amount", sides)
        .groupBy("account_key")
        .agg(
            F.count_if(~F.col("is_receiver")).alias("sent"),
            F.count_if("is_receiver").alias("received"),
            F.sum("transaction_amount").alias("amount"),
        )
    )
    has_mismatch = any_of(
        ~F.col(f"stored_{metric}").eqNullSafe(F.col(f"actual_{metric}"))
        for metric in ("sent", "received", "amount")
    )
    return (
        tables["dim_account"]
        .join(version_totals, "account_key", "left")
        .groupBy("account_id")
        .agg(
            latest_version_value("sent_txn_count").alias("stored_sent"),
            count_sum("sent").alias("actual_sent"),
            latest_version_value("received_txn_count").alias("stored_received"),
            count_sum("received").alias("actual_received"),
            latest_version_value("total_txn_amount").alias("stored_amount"),
            money_sum("amount").alias("actual_amount"),
        )
        .where(has_mismatch)
    )


def balance_continuity_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Return entries where a customer's opening balance differs from the previous closing balance.

    Entries are ordered by step and transaction key, not by arrival. They are partitioned by hour
    and key range to avoid sorting a high-volume account in a single task.
    """
    ledger = Warehouse(spark, source)["ledger"]
    side_columns = {
        "account_id": ("orig_id", "dest_id"),
        "balance_before": ("orig_before", "dest_before"),
        "balance_after": ("orig_after", "dest_after"),
    }
    entries = (
        deduplicate_transactions(
            ledger,
            "step",
            *(column for pair in side_columns.values() for column in pair),
        )
        .select("transaction_key", "step", explode_transaction_sides(**side_columns))
        .where(~is_merchant("account_id"))
    )
    lagged_entries = with_distributed_lag(
        entries,
        group=["account_id"],
        order=["step", "transaction_key", "is_receiver"],
        slices=[F.col("step"), key_range_bucket(ledger, "transaction_key")],
        value=F.struct("transaction_key", "balance_after"),
    )
    opening_balance = F.col("balance_before")
    previous_balance = F.col("previous.balance_after")
    return lagged_entries.where(opening_balance != previous_balance).select(
        "transaction_key",
        side_name().alias("side"),
        "account_id",
        "step",
        F.col("previous.transaction_key").alias("previous_transaction_key"),
        previous_balance.alias("previous_after"),
        opening_balance,
        (opening_balance - previous_balance).alias("difference"),
    )
