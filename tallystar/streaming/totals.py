"""Streaming aggregations over the ledger.

Aggregation state never expires, so a row that arrives weeks late still updates its day or window.
Rows are partially aggregated before the shuffle to the state store, and only changed groups are
written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.accounts import (
    ActivityBandThresholds,
    activity_band,
    explode_transaction_sides,
)
from tallystar.functions.decimals import money_sum
from tallystar.functions.steps import hour_start_timestamp, step_date, step_hour
from tallystar.operators.ledger import filter_merchant_payments, filter_money_movements
from tallystar.sources.warehouse import open_target
from tallystar.streaming.runner import (
    StreamOptions,
    deduplicate_transactions,
    read_feed,
)
from tallystar.streaming.upserts import upsert_stream


def stream_daily_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain volume and fraud metrics by day and type code in the ``daily_activity`` table."""
    ledger = filter_money_movements(read_feed(spark, source, "ledger", options))
    calendar_date = step_date().alias("calendar_date")
    flag_cols = ("is_fraud", "is_flagged_fraud")
    key_cols = ["calendar_date", "type_code"]
    activity = (
        deduplicate_transactions(
            ledger, calendar_date, "type_code", "amount", *flag_cols
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
            money_sum("amount", F.col("is_fraud")).alias("fraud_amount"),
            F.count_if("is_flagged_fraud").alias("flagged_count"),
        )
    )
    return upsert_stream(
        "daily_activity", activity, key_cols, open_target(spark, target), options
    )


def stream_merchant_sliding_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``merchant_windows``: revenue over 24-hour windows that slide every six hours."""
    payments = filter_merchant_payments(read_feed(spark, source, "ledger", options))
    event_time = hour_start_timestamp(step_date(), step_hour()).alias("moment")
    key_cols = ["merchant_id", "window_start"]
    windowed_revenue = (
        deduplicate_transactions(payments, "merchant_id", event_time, "amount")
        .withColumn("window_start", F.window("moment", "24 hours", "6 hours")["start"])
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("payment_count"),
            money_sum("amount").alias("gross_revenue"),
            F.max("amount").alias("max_ticket_value"),
        )
    )
    return upsert_stream(
        "merchant_windows",
        windowed_revenue,
        key_cols,
        open_target(spark, target),
        options,
    )


def stream_account_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    bands: ActivityBandThresholds = ActivityBandThresholds(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each account's totals, activity band and latest balance in ``account_state``.

    The latest entry is chosen by ledger order, so a late row never overwrites a newer balance.
    """
    ledger = filter_money_movements(read_feed(spark, source, "ledger", options))
    id_cols = ("orig_id", "dest_id")
    balance_cols = ("orig_after", "dest_after")
    latest_entry = F.max(F.struct("step", "transaction_key", "is_receiver", "balance"))
    accounts = (
        deduplicate_transactions(ledger, "step", "amount", *id_cols, *balance_cols)
        .select(
            "step",
            "transaction_key",
            "amount",
            explode_transaction_sides(account_id=id_cols, balance=balance_cols),
        )
        .groupBy("account_id")
        .agg(
            F.count_if(~F.col("is_receiver")).alias("sent_txn_count"),
            F.count_if("is_receiver").alias("received_txn_count"),
            money_sum("amount").alias("total_txn_amount"),
            activity_band(F.count("*"), bands).alias("activity_band"),
            latest_entry["step"].alias("last_seen_step"),
            latest_entry["transaction_key"].alias("last_transaction_key"),
            latest_entry["balance"].alias("last_balance"),
        )
    )
    warehouse = open_target(spark, target)
    return upsert_stream("account_state", accounts, ["account_id"], warehouse, options)
