"""Enrich transactions with point-in-time features from the sender's history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.accounts import explode_transaction_sides
from tallystar.functions.signals import signal_mask
from tallystar.model import UNKNOWN_LOCATION
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import deduplicate_transactions, filter_money_movements

RECENT_HOURS = 24


def with_sender_history(ledger: DataFrame) -> DataFrame:
    """Return one row per money movement with ``signals``, ``place`` and sender history features.

    - ``sent_before`` and ``sent_here_before``: number of transactions sent at earlier steps,
      overall and at this row's location;
    - ``usual_size``: mean ``log1p(amount)`` of all transactions sent at earlier steps;
    - ``sent_recently``: number of transactions sent in the previous 24 hours;
    - ``recent_inflow``: amount transferred to the sender in the current and previous 24 hours.

    No future steps are used. Window partitions hold one row per hour, regardless of how many
    transactions or locations an account has.
    """
    location = F.coalesce("location_id", F.lit(UNKNOWN_LOCATION))
    columns = [
        "step",
        "type_code",
        "amount",
        "orig_id",
        "orig_before",
        "dest_id",
        "is_fraud",
    ]
    transactions = deduplicate_transactions(
        filter_money_movements(ledger),
        *columns,
        location.alias("place"),
        signal_mask().alias("signals")
    )
    is_receiver = F.col("is_receiver")
    amount = F.col("amount")
    sent_count = F.sum("sent")
    by_step = Window.partitionBy("orig_id").orderBy("step")
    prior_steps = by_step.rangeBetween(Window.unboundedPreceding, -1)
    account_history = (
        transactions.select(
            "step",
            "type_code",
            amount,
            explode_transaction_sides(orig_id=("orig_id", "dest_id")),
        )
        .where(~is_receiver | (F.col("type_code") == "TRANSFER"))
        .groupBy("orig_id", "step")
        .agg(
            F.count_if(~is_receiver).alias("sent"),
            F.sum(F.when(~is_receiver, F.log1p(amount))).alias("sizes"),
            F.sum(F.when(is_receiver, amount)).cast("double").alias("inflow"),
        )
        .select(
            "orig_id",
            "step",
            sent_count.over(prior_steps).alias("sent_before"),
            F.try_divide(
                F.sum("sizes").over(prior_steps), sent_count.over(prior_steps)
            ).alias("usual_size"),
            sent_count.over(by_step.rangeBetween(-RECENT_HOURS, -1)).alias(
                "sent_recently"
            ),
            F.sum("inflow")
            .over(by_step.rangeBetween(-RECENT_HOURS, 0))
            .alias("recent_inflow"),
        )
        .fillna(0, ["sent_before", "sent_recently", "recent_inflow"])
    )
    join_keys = ["orig_id", "step", "place"]
    prior_location_count = F.zeroifnull(
        F.sum("count").over(prior_steps.partitionBy("orig_id", "place"))
    )
    hourly_counts = transactions.groupBy(*join_keys).count()
    location_history = hourly_counts.select(
        *join_keys, prior_location_count.alias("sent_here_before")
    )
    return lookup_join(
        transactions,
        lookup_join(location_history, account_history, ["orig_id", "step"]),
        join_keys,
    )
