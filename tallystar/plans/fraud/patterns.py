"""Detect suspicious patterns that span multiple ledger transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.decimals import money_sum, percent
from tallystar.functions.signals import SignalThresholds
from tallystar.functions.steps import step_date
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import (
    deduplicate_transactions,
    filter_merchant_payments,
    filter_money_movements,
    filter_transfers,
)
from tallystar.operators.ordering import key_range_bucket, with_distributed_lag
from tallystar.operators.velocity import aggregate_contacts, trailing_activity
from tallystar.sources.warehouse import Warehouse


def sender_velocity(spark: SparkSession, source: str, *, hours: int = 24) -> DataFrame:
    """Compute velocity features for each transaction from its sender's trailing activity.

    Only earlier steps are included, so later rows never change a result. Features are computed
    once per sender and hour, then joined back to the transactions.
    """
    ledger = filter_money_movements(Warehouse(spark, source)["ledger"])
    transactions = deduplicate_transactions(
        ledger, "orig_id", "dest_id", "step", "amount"
    )
    contacts = aggregate_contacts(transactions, "orig_id", "dest_id")
    features = trailing_activity(
        contacts, "orig_id", hours, include_current=False
    ).select(
        "orig_id",
        "step",
        F.col("transactions").alias("recent_count"),
        F.col("amount").alias("recent_amount"),
        F.col("partners").alias("recent_receivers"),
        (F.col("step") - F.col("previous_step")).alias("hours_since_last"),
    )
    first_contacts = contacts.groupBy("orig_id", "dest_id").agg(
        F.min("step").alias("first_step")
    )
    enriched = lookup_join(
        transactions, first_contacts, ["orig_id", "dest_id"]
    ).withColumn("is_new_receiver", F.col("step") == F.col("first_step"))
    return lookup_join(enriched, features, ["orig_id", "step"]).select(
        "transaction_key", *features.columns, "is_new_receiver"
    )


def structuring_alerts(
    spark: SparkSession,
    source: str,
    *,
    near_from: Decimal = Decimal("135.00"),
    high_value: Decimal = SignalThresholds.high_value,
    min_transactions: int = 3,
) -> DataFrame:
    """Find senders with several same-day transfers or cash-outs just below ``high_value``."""
    amount = F.col("amount")
    near_threshold = filter_money_movements(
        Warehouse(spark, source)["ledger"], "TRANSFER", "CASH_OUT"
    ).where((amount >= F.lit(near_from)) & (amount < F.lit(high_value)))
    return (
        deduplicate_transactions(near_threshold, "orig_id", "dest_id", "step", amount)
        .groupBy("orig_id", step_date().alias("calendar_date"))
        .agg(
            F.count("*").alias("near_count"),
            money_sum(amount).alias("near_amount"),
            F.count_distinct("dest_id").alias("receivers"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
        .where(F.col("near_count") >= min_transactions)
    )


def fan_in_alerts(
    spark: SparkSession, source: str, *, hours: int = 24, min_senders: int = 5
) -> DataFrame:
    """Find possible funnel accounts and, for each, the window with the most distinct senders.

    Windows slide by one hour. Ties are broken by the earliest window.
    """
    ledger = filter_transfers(Warehouse(spark, source)["ledger"])
    transactions = deduplicate_transactions(
        ledger, "orig_id", "dest_id", "step", "amount"
    )
    contacts = aggregate_contacts(transactions, "dest_id", "orig_id")
    rank_window = Window.partitionBy("dest_id").orderBy(F.desc("partners"), "step")
    return (
        trailing_activity(contacts, "dest_id", hours, include_current=True)
        .where(F.col("partners") >= min_senders)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .select(
            "dest_id",
            F.col("step").alias("window_end_step"),
            F.col("partners").alias("senders"),
            F.col("transactions").alias("transfer_count"),
            F.col("amount").alias("received_amount"),
        )
    )


def compromised_merchants(
    spark: SparkSession, source: str, *, hours: int = 168, min_victims: int = 3
) -> DataFrame:
    """Rank merchants by the share of payers first defrauded within ``hours`` after paying them.

    Only distinct payers are counted, so redelivered records do not need deduplicating first.
    """
    ledger = Warehouse(spark, source)["ledger"]
    frauds = filter_money_movements(ledger).where("is_fraud")
    victims = frauds.groupBy("orig_id").agg(F.min("step").alias("fraud_step"))
    is_exposure = (F.col("fraud_step").cast("bigint") - F.col("step")).between(1, hours)
    merchants = (
        lookup_join(filter_merchant_payments(ledger), victims, "orig_id", "left")
        .groupBy("merchant_id", "orig_id")
        .agg(F.bool_or(is_exposure).alias("is_exposed"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("payers"),
            F.count_if("is_exposed").alias("exposed_victims"),
        )
        .where(F.col("exposed_victims") >= min_victims)
        .withColumn("victim_pct", percent("exposed_victims", "payers"))
    )
    # The rounded percentage has at most 10,001 distinct values, so an unpartitioned window is safe.
    rank_offset = F.sum("count").over(Window.orderBy(F.desc("victim_pct"))) - F.col(
        "count"
    )
    ranks = (
        merchants.groupBy("victim_pct")
        .count()
        .withColumn("suspicion_rank", rank_offset + 1)
    )
    return lookup_join(merchants, ranks.drop("count"), "victim_pct")


def double_charges(
    spark: SparkSession, source: str, *, within_hours: int = 1
) -> DataFrame:
    """Find payments with the same payer, receiver and amount as a recent earlier payment.

    Redelivered records share a transaction key and do not count as double charges. Each payment is
    compared only with its immediate predecessor, so a burst of n payments yields n - 1 rows.
    """
    payments = filter_money_movements(
        Warehouse(spark, source)["ledger"], "PAYMENT"
    ).where(F.col("amount") > 0)
    match_cols = ["orig_id", "dest_id", "amount"]
    with_previous = with_distributed_lag(
        deduplicate_transactions(payments, *match_cols, "step"),
        group=match_cols,
        order=["step", "transaction_key"],
        slices=[F.col("step"), key_range_bucket(payments, "transaction_key")],
        value=F.struct("transaction_key", "step"),
    )
    elapsed_hours = F.col("step").cast("bigint") - F.col("previous.step")
    return with_previous.where(elapsed_hours <= within_hours).select(
        "transaction_key",
        F.col("previous.transaction_key").alias("previous_transaction_key"),
        *match_cols,
        "step",
    )
