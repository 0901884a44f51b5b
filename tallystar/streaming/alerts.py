"""Streaming jobs that append fraud alerts as ledger transactions arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import is_set
from tallystar.functions.signals import SignalThresholds, reason_codes, signal_mask
from tallystar.functions.steps import hour_block
from tallystar.operators.history import latest_version_value
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import filter_money_movements
from tallystar.session import run_concurrently
from tallystar.sources.literals import empty_dataframe
from tallystar.sources.warehouse import Draft, Warehouse, open_target
from tallystar.streaming.logs import KEY, LedgerLog
from tallystar.streaming.runner import StreamOptions, read_feed, run_stream

ALERTS = "fraud_alerts"
MULE_PAIRS = "transfer_cash_outs"


def stream_fraud_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
    min_signals: int = 1,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append one alert to ``fraud_alerts`` for each incoming transaction that the scorecard flags.

    Only flagged transactions are logged for deduplication. The activity band comes from the
    sender's current row in the account dimension; each batch looks up only its own senders.
    """
    warehouse = open_target(spark, target)
    mask = F.col("mask")
    log = LedgerLog(warehouse, "flagged_transactions", "orig_id")
    flagged = (
        read_feed(spark, source, "ledger", options)
        .select(KEY, "step", "orig_id", "amount", signal_mask(thresholds).alias("mask"))
        .where(F.bit_count(mask) >= min_signals)
    )

    def build_alerts(df: DataFrame) -> DataFrame:
        activity_bands = (
            Warehouse(spark, source)["dim_account"]
            .where(is_set("is_current_row"))
            .withColumnRenamed("account_id", "orig_id")
            .join(df.select("orig_id").distinct(), "orig_id", "semi")
            .groupBy("orig_id")
            .agg(latest_version_value("activity_band").alias("activity_band"))
        )
        return lookup_join(df, activity_bands, "orig_id", "left").select(
            KEY,
            "orig_id",
            "amount",
            F.bit_count(mask).alias("signal_count"),
            reason_codes(mask).alias("reason_code_list"),
            "activity_band",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Draft]:
        new_df = log.unseen(batch_df)
        writes = [
            partial(warehouse.stage_append, ALERTS, build_alerts(new_df)),
            partial(log.stage, new_df.select(KEY, "cell")),
        ]
        return run_concurrently(spark, writes)

    run_stream(ALERTS, flagged, warehouse, process_batch, options)
    return warehouse.get(
        ALERTS, build_alerts(empty_dataframe(spark, flagged.schema)).schema
    )


def stream_transfer_cash_out(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    within_hours: int = 24,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append to ``transfer_cash_outs`` each transfer whose receiver cashes out the same amount.

    The cash-out must follow within ``within_hours``. Both sides are logged by day and account, so
    out-of-order and late rows still match. Each batch is joined only with the days around its own
    rows, and the join for a skewed account is split across many tasks.
    """
    warehouse = open_target(spark, target)
    step = F.col("step")
    is_transfer = F.col("is_transfer")
    log = LedgerLog(warehouse, "mule_movements", "mule_id")
    movements = (
        filter_money_movements(
            read_feed(spark, source, "ledger", options), "TRANSFER", "CASH_OUT"
        )
        .where(F.col("amount") > 0)
        .withColumn("is_transfer", F.col("type_code") == "TRANSFER")
        .withColumn(
            "mule_id", F.when(is_transfer, F.col("dest_id")).otherwise(F.col("orig_id"))
        )
        .select(KEY, step, "orig_id", "mule_id", "amount", is_transfer)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Draft]:
        new_df = log.unseen(batch_df)
        hour = step.cast("bigint")
        start_step = F.when(is_transfer, hour).otherwise(hour - within_hours)
        history_df = log.during(
            new_df, start_step, start_step + within_hours, like=new_df
        )
        pairs = mule_pairs(new_df, new_df.unionByName(history_df), within_hours)
        pairs = pairs.union(mule_pairs(history_df, new_df, within_hours))
        writes = [
            partial(warehouse.stage_append, MULE_PAIRS, pairs),
            partial(log.stage, new_df),
        ]
        return run_concurrently(spark, writes)

    run_stream(MULE_PAIRS, movements, warehouse, process_batch, options)
    empty_df = empty_dataframe(spark, movements.schema)
    return warehouse.get(
        MULE_PAIRS, mule_pairs(empty_df, empty_df, within_hours).schema
    )


def mule_pairs(left_df: DataFrame, right_df: DataFrame, within_hours: int) -> DataFrame:
    """Join transfers in ``left_df`` to cash-outs in ``right_df`` by account, amount and time."""
    step = F.col("step").cast("bigint")
    hours = max(within_hours, 1)
    blocks = F.explode(
        F.sequence(hour_block(step, hours), hour_block(step + within_hours, hours))
    )
    transfers = left_df.where("is_transfer")
    cash_outs = right_df.where(~F.col("is_transfer"))
    transfers = transfers.select(KEY, "orig_id", "mule_id", "amount", step, blocks)
    cash_outs = cash_outs.select(
        KEY, "mule_id", "amount", step, hour_block(step, hours)
    )
    elapsed = F.col("cash_out_step") - F.col("transfer_step")
    return lookup_join(
        transfers.toDF(
            "transfer_key", "source_id", "mule_id", "amount", "transfer_step", "block"
        ),
        cash_outs.toDF("cash_out_key", "mule_id", "amount", "cash_out_step", "block"),
        ["mule_id", "amount", "block"],
        where=elapsed.between(0, within_hours),
    ).select(
        "transfer_key",
        "cash_out_key",
        "source_id",
        "mule_id",
        "amount",
        elapsed.cast("int").alias("elapsed_hours"),
    )
