"""Fund tracing and cycle detection over time-ordered transactions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.steps import hour_block
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import (
    deduplicate_transactions,
    filter_money_movements,
    filter_transfers,
)
from tallystar.sources.scratch import materialize, read_snapshots, snapshot
from tallystar.sources.warehouse import Warehouse

LEGS = ("first", "second", "third")


def round_trip_transfers(
    spark: SparkSession, source: str, *, within_hours: int = 72
) -> DataFrame:
    """Find sequences of three transfers that return funds to the sender via two other accounts.

    Account cycles are detected per time block, filtered by hour, and only then joined back to
    transactions. This avoids joining a hub's incoming transfers to its outgoing transfers, and a
    longer history only adds more blocks.
    """
    ledger = filter_transfers(Warehouse(spark, source)["ledger"])
    transfers = materialize(
        deduplicate_transactions(ledger, "orig_id", "dest_id", "step", "amount")
    )
    # A round trip is assigned to its starting block, so each block extends into the next.
    block_hours = 2 * max(within_hours, 1)
    step = F.col("step").cast("bigint")
    blocks = F.sequence(
        hour_block(step - within_hours, block_hours), hour_block(step, block_hours)
    )
    cycles = _account_cycles(transfers.withColumn("block", F.explode(blocks)))
    starts_in_block = hour_block(F.col("first_step"), block_hours) == F.col("block")
    round_trips = _timed_cycles(cycles, within_hours).where(starts_in_block)
    for leg, next_leg in zip(LEGS, LEGS[1:] + LEGS[:1]):
        join_keys = [f"{leg}_id", f"{next_leg}_id", f"{leg}_step"]
        round_trips = lookup_join(
            transfers.toDF(f"{leg}_key", *join_keys, f"{leg}_amount"),
            round_trips,
            join_keys,
        )

    first, second, third = (_ordering_key(f"{leg}_step", f"{leg}_key") for leg in LEGS)
    return round_trips.where((first < second) & (second < third)).select(
        *(f"{leg}_key" for leg in LEGS),
        F.col("first_id").alias("origin_id"),
        (F.col("third_step") - F.col("first_step")).alias("elapsed_hours"),
        F.least(*(f"{leg}_amount" for leg in LEGS)).alias("smallest_amount"),
    )


def _ordering_key(step_col: str, key_col: str) -> Column:
    """Return a sort key that orders transactions by step, then by transaction key."""
    return F.struct(F.col(step_col).alias("step"), F.col(key_col).alias("key"))


def _account_cycles(transfers: DataFrame) -> DataFrame:
    """Return each directed triangle once per ``block``, with its ``senders`` and their ``steps``.

    Triangles are enumerated from their lowest-degree node towards higher-degree neighbours. This
    limits skew, as each node has at most O(sqrt(edges)) higher-degree neighbours.
    """
    # Steps are deduplicated per edge, so the array size is bounded by the block length.
    distinct_steps = F.collect_set("step").alias("steps")
    edges = materialize(
        transfers.groupBy("block", "orig_id", "dest_id").agg(distinct_steps)
    )
    endpoints = edges.select(
        "block", F.explode(F.array("orig_id", "dest_id")).alias("account")
    )
    degrees = endpoints.groupBy("block", "account").count()
    ranked_edges = edges
    for side in ("orig", "dest"):
        side_degrees = degrees.toDF("block", f"{side}_id", f"{side}_degree")
        ranked_edges = lookup_join(ranked_edges, side_degrees, [f"{side}_id", "block"])
    sender_rank, receiver_rank = (
        F.struct(
            F.col(f"{side}_degree").alias("degree"), F.col(f"{side}_id").alias("id")
        )
        for side in ("orig", "dest")
    )
    outgoing_edges = ranked_edges.where(sender_rank < receiver_rank).select(
        *edges.columns
    )
    incoming_edges = ranked_edges.where(sender_rank > receiver_rank).select(
        *edges.columns
    )
    open_paths = lookup_join(
        outgoing_edges.toDF("block", "a", "b", "a_steps"),
        incoming_edges.toDF("block", "c", "a", "c_steps"),
        ["a", "block"],
        where=F.col("b") != F.col("c"),
    )
    closing_edges = edges.toDF("block", "b", "c", "b_steps")
    return lookup_join(open_paths, closing_edges, ["b", "c", "block"]).select(
        "block",
        F.array("a", "b", "c").alias("senders"),
        F.array("a_steps", "b_steps", "c_steps").alias("steps"),
    )


def _timed_cycles(cycles: DataFrame, within_hours: int) -> DataFrame:
    """Expand cycles into all rotations and non-decreasing step sequences within the time limit."""
    rotations = cycles.withColumn("start", F.explode(F.lit([0, 1, 2]))).select(
        "block",
        *(
            F.col(column)[(F.col("start") + offset) % 3].alias(f"{leg}_{suffix}")
            for offset, leg in enumerate(LEGS)
            for column, suffix in (("senders", "id"), ("steps", "steps"))
        ),
    )

    def explode_steps(steps_col: str, max_step: Column) -> Column:
        return F.explode(
            F.filter(
                steps_col, lambda step: step.between(F.col("first_step"), max_step)
            )
        )

    deadline = F.col("first_step").cast("bigint") + within_hours
    return (
        rotations.withColumn("first_step", F.explode("first_steps"))
        .withColumn("third_step", explode_steps("third_steps", deadline))
        .withColumn("second_step", explode_steps("second_steps", F.col("third_step")))
        .drop(*(f"{leg}_steps" for leg in LEGS))
    )


def stolen_funds_trace(
    spark: SparkSession, source: str, *, within_hours: int = 24, min_kept_pct: int = 90
) -> DataFrame:
    """Trace all transfers and cash-outs downstream of each fraudulent transfer, to any depth.

    A transaction is a next hop if the receiver forwards between ``min_kept_pct`` and 100 percent
    of the amount within ``within_hours``. ``hops`` is the shortest path length.

    Each level of the breadth-first search joins on account, time block and amount band, so a
    high-volume account is only matched against its transactions of similar time and amount.
    """
    ledger = filter_money_movements(
        Warehouse(spark, source)["ledger"], "TRANSFER", "CASH_OUT"
    )
    is_cash_out = (F.col("type_code") == "CASH_OUT").alias("is_cash_out")
    detail_columns = ["dest_id", "amount", "is_cash_out", "step"]
    transactions = snapshot(
        deduplicate_transactions(
            ledger.where(F.col("amount") > 0).withColumn("is_cash_out", is_cash_out),
            "orig_id",
            "is_fraud",
            *detail_columns,
        )
    )
    frontier = transactions.rows.where("is_fraud").withColumn(
        "origin_key", F.col("transaction_key")
    )
    trace_keys = ["origin_key", "transaction_key"]
    levels = []
    visited = []
    is_transfer = ~F.col("is_cash_out")
    step_bounds = {
        "earliest_open": F.min(F.when(is_transfer, F.col("step"))),
        "latest": F.max("step"),
    }
    while True:
        next_hops = _find_next_hops(
            frontier.where(is_transfer), transactions.rows, within_hours, min_kept_pct
        )
        next_hops = next_hops.select(
            *trace_keys, F.lit(len(levels) + 1).alias("hops"), *detail_columns
        ).distinct()
        if visited:
            next_hops = next_hops.join(read_snapshots(visited), trace_keys, "left_anti")
        levels.append(snapshot(next_hops, **step_bounds))
        frontier, min_transfer_step = (
            levels[-1].rows,
            levels[-1].figures["earliest_open"],
        )
        if min_transfer_step is None:
            break
        # Paths only move forward in time, so levels ending before the frontier cannot be revisited.
        visited = [
            level for level in levels if level.figures["latest"] >= min_transfer_step
        ]
    transactions.discard()
    return read_snapshots(levels).drop("step")


def _find_next_hops(
    frontier: DataFrame, transactions: DataFrame, within_hours: int, min_kept_pct: int
) -> DataFrame:
    block_hours = max(within_hours, 1)
    band_width = max(math.log(100 / max(min_kept_pct, 1)), 0.01)

    def to_amount_band(amount: Column) -> Column:
        return F.floor(F.log1p(amount) / band_width)

    amount = F.col("amount")
    block = hour_block(F.col("step"), block_hours)
    min_amount = amount * min_kept_pct / 100
    probes = (
        frontier.withColumn("block", F.explode(F.array(block, block + 1)))
        .withColumn(
            "band",
            F.explode(F.sequence(to_amount_band(min_amount), to_amount_band(amount))),
        )
        .select(
            "origin_key",
            F.col("dest_id").alias("orig_id"),
            "block",
            "band",
            _ordering_key("step", "transaction_key").alias("received_at"),
            min_amount.alias("least"),
            amount.alias("most"),
        )
    )
    is_next_hop = (
        (_ordering_key("step", "transaction_key") > F.col("received_at"))
        & (F.col("step") - F.col("received_at.step") <= within_hours)
        & amount.between(F.col("least"), F.col("most"))
    )
    candidates = transactions.withColumns(
        {"block": block, "band": to_amount_band(amount)}
    )
    return lookup_join(
        candidates, probes, ["orig_id", "block", "band"], where=is_next_hop
    )
