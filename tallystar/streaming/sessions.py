"""Incremental sessionization of the ledger stream by sender.

Spark's session windows emit a session only once a watermark has closed it, and cannot count
distinct values. Here open sessions are visible and any late row may still merge two of them, so
each micro-batch rebuilds only the affected sessions from a log of the transactions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallystar.functions.decimals import money_sum
from tallystar.functions.flags import null_as_false
from tallystar.model import BIGINT, INT, MONEY_TOTAL, TEXT
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import filter_money_movements
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Draft, open_target
from tallystar.streaming.logs import BUCKETS, LedgerLog, bucket
from tallystar.streaming.runner import StreamOptions, read_feed, run_stream
from tallystar.streaming.upserts import UpsertTable

ACTIVITY = "sender_activity"
SESSIONS = "sender_sessions"
SESSION_SCHEMA = StructType(
    [
        StructField("orig_id", TEXT),
        StructField("first_step", INT),
        StructField("last_step", INT),
        StructField("transaction_count", BIGINT),
        StructField("total_amount", MONEY_TOTAL),
        StructField("receivers", BIGINT),
    ]
)


def stream_sender_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_gap_hours: int = 6,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``sender_sessions``: each sender's transactions, sessionized by inactivity gap.

    A late row that bridges two sessions merges them into a single row.
    """
    warehouse = open_target(spark, target)
    sessions = UpsertTable(
        warehouse, SESSIONS, SESSION_SCHEMA, ["orig_id", "first_step"]
    )
    activity_log = LedgerLog(warehouse, ACTIVITY, "orig_id")
    ledger = filter_money_movements(read_feed(spark, source, "ledger", options))

    def process_batch(batch: DataFrame, batch_id: int) -> list[Draft]:
        new_rows = activity_log.unseen(batch)
        first_step = F.col("first_step")
        stored_sessions = sessions.current(
            partial(_candidate_sessions, new_rows, max_gap_hours)
        )
        spans = materialize(_affected_spans(new_rows, stored_sessions, max_gap_hours))
        reopened = spans.where("is_stored")
        activity = new_rows.unionByName(
            activity_log.during(reopened, first_step, F.col("last_step"), like=new_rows)
        )
        superseded = reopened.where(first_step != F.col("session_start"))
        deleted = superseded.select(*sessions.key, "last_step")
        writes = [
            partial(
                sessions.stage, _rebuild_sessions(spans, activity), batch_id, deleted
            ),
            partial(activity_log.stage, new_rows),
        ]
        return run_concurrently(spark, writes)

    transactions = ledger.select(
        "transaction_key", "orig_id", "step", "dest_id", "amount"
    )
    run_stream(SESSIONS, transactions, warehouse, process_batch, options)
    return sessions.current()


def _candidate_sessions(
    arrivals: DataFrame, max_gap: int, sessions: DataFrame
) -> DataFrame:
    """Return sessions ending no more than ``max_gap`` hours before the sender's earliest new row.

    A session's end only increases, so dropping its latest version also drops the older ones.
    Before the join, a late row lowers the cutoff only for its own bucket of senders.
    """
    last_step = F.col("last_step")
    sender_cutoff = F.col("since")
    cutoff = (F.min("step").cast("bigint") - max_gap).alias("since")
    cutoff_by_bucket = dict(arrivals.groupBy(bucket("orig_id")).agg(cutoff).collect())
    bucket_cutoff = F.lit(
        [cutoff_by_bucket.get(bucket_id) for bucket_id in range(BUCKETS)]
    )[bucket("orig_id")]
    recent = sessions.where(
        (last_step >= min(cutoff_by_bucket.values(), default=0))
        & (last_step >= bucket_cutoff)
    )
    senders = arrivals.groupBy("orig_id").agg(cutoff)
    return lookup_join(recent, senders, "orig_id", "semi", last_step >= sender_cutoff)


def _affected_spans(
    arrivals: DataFrame, stored_sessions: DataFrame, max_gap: int
) -> DataFrame:
    """Return the new hours and the stored sessions they affect, each with its ``session_start``.

    A sender has at most one span of either kind per hour, which bounds the window partitions.
    """
    first_step = F.col("first_step")
    new_spans = arrivals.select("orig_id", "step", "step", F.lit(False))
    stored_spans = stored_sessions.select(
        "orig_id", first_step, "last_step", F.lit(True).alias("is_stored")
    )
    sender_window = Window.partitionBy("orig_id").orderBy(first_step, "is_stored")
    prev_max_end = F.max("last_step").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("orig_id", "session_start")
    return (
        stored_spans.union(new_spans.toDF(*stored_spans.columns).distinct())
        .withColumn(
            "continues",
            null_as_false(first_step.cast("bigint") - prev_max_end <= max_gap),
        )
        .withColumn(
            "session_start",
            F.max(F.when(~F.col("continues"), first_step)).over(sender_window),
        )
        .withColumn("is_untouched", F.bool_and("is_stored").over(session_window))
        .where(~F.col("is_untouched"))
        .select(*stored_spans.columns, "session_start")
    )


def _rebuild_sessions(spans: DataFrame, activity: DataFrame) -> DataFrame:
    session_hours = spans.select(
        "orig_id",
        F.explode(F.sequence("first_step", "last_step")).alias("step"),
        "session_start",
    )
    return (
        lookup_join(activity, session_hours.distinct(), ["orig_id", "step"])
        .groupBy("orig_id", F.col("session_start").alias("first_step"))
        .agg(
            F.max("step").alias("last_step"),
            F.count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
            F.count_distinct("dest_id").alias("receivers"),
        )
    )
