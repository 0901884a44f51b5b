"""Maintain the scorecard's daily precision and recall from facts and later fraud verdicts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallystar.functions.decimals import count_sum, percent
from tallystar.functions.flags import is_set
from tallystar.model import BIGINT, DATE
from tallystar.operators.facts import with_calendar_date
from tallystar.operators.joins import lookup_join, filter_to_key_range
from tallystar.session import run_concurrently
from tallystar.sources.warehouse import Draft, Warehouse, open_target
from tallystar.streaming.runner import (
    StreamOptions,
    read_feed,
    require_append_only,
    run_stream,
)

FACTS = "monitored_facts"
VERDICTS = "fraud_verdicts"
DAYS = "scorecard_days"
COUNTS = ("alerts", "total_frauds", "true_positives")
DAY_SCHEMA = StructType(
    [
        StructField("calendar_date", DATE),
        *(StructField(name, BIGINT) for name in COUNTS),
    ]
)


def stream_scorecard_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_signals: int = 1,
    verdict_source: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update daily scorecard recall and precision as verdicts revise fraud labels.

    A transaction's latest verdict overrides the fact's own label, regardless of arrival order.
    Both streams are logged. Each batch adds its new facts to ``scorecard_days`` and adjusts the
    daily counts for previously processed facts whose label changed; nothing else is recomputed.

    Facts may come from a published warehouse, provided the table is append-only between runs.
    In that case, corrections are read from the ``verdict_source`` folder.
    """
    warehouse = open_target(spark, target)
    require_append_only(Warehouse(spark, source), "fact_transaction", warehouse)
    facts = read_feed(spark, source, "fact_transaction", options).select(
        "transaction_key", "date_key", "risk_signal_key", _label("is_fraud")
    )
    verdicts = (
        read_feed(spark, verdict_source or source, "fact_corrections", options)
        .where((F.col("change_kind") == "AMEND") & F.col("new_is_fraud").isNotNull())
        .select(
            "transaction_key", "corrected_ts", "correction_id", _label("new_is_fraud")
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Draft]:
        tables = Warehouse(spark, source)
        is_verdict = F.col("correction_id").isNotNull()
        is_alert = (F.col("signal_count") >= min_signals).alias("is_alert")
        appends = {
            FACTS: with_calendar_date(batch_df.where(~is_verdict), tables["dim_date"])
            .join(tables["dim_risk_signal"], "risk_signal_key")
            .select("transaction_key", "calendar_date", is_alert, "label"),
            VERDICTS: batch_df.where(is_verdict).select(*verdicts.columns),
        }
        drafts = run_concurrently(
            spark, (partial(warehouse.stage_append, *a) for a in appends.items())
        )
        deltas = _count_deltas(warehouse, *(draft.rows for draft in drafts))
        daily_counts = (
            deltas.unionByName(
                warehouse.get(DAYS, DAY_SCHEMA).select(*DAY_SCHEMA.names)
            )
            .groupBy("calendar_date")
            .agg(*(F.sum(name).alias(name) for name in COUNTS))
        )
        return [*drafts, warehouse.stage(DAYS, _with_rates(daily_counts))]

    events = facts.unionByName(verdicts, allowMissingColumns=True)
    run_stream(DAYS, events, warehouse, process_batch, options)
    return _with_rates(warehouse.get(DAYS, DAY_SCHEMA))


def _label(flag: str) -> Column:
    return is_set(flag).cast("int").alias("label")


def _with_rates(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.withColumns(
        {
            "recall_pct": percent("true_positives", "total_frauds"),
            "precision_pct": percent("true_positives", "alerts"),
        }
    )


def _count_deltas(
    warehouse: Warehouse, new_facts: DataFrame, new_verdicts: DataFrame
) -> DataFrame:
    """Compute a batch's daily count deltas relative to the published state of ``warehouse``."""
    key, is_new = "transaction_key", F.col("is_new")

    def union_with_history(name: str, new_df: DataFrame, keys: DataFrame) -> DataFrame:
        df = new_df.withColumn("is_new", F.lit(True))
        if name not in warehouse:
            return df
        log = filter_to_key_range(warehouse[name], keys, key).withColumn(
            "is_new", F.lit(False)
        )
        return df.unionByName(lookup_join(log, keys.distinct(), key, "left_semi"))

    verdict_keys = new_verdicts.select(key)
    facts = union_with_history(FACTS, new_facts, verdict_keys)
    sort_key = F.struct("corrected_ts", "correction_id")
    latest_verdicts = (
        union_with_history(
            VERDICTS, new_verdicts, verdict_keys.union(new_facts.select(key))
        )
        .groupBy(key)
        .agg(
            F.max_by("label", F.when(~is_new, sort_key)).alias("verdict_before"),
            F.max_by("label", sort_key).alias("verdict_now"),
        )
    )
    previous_label = F.when(is_new, 0).otherwise(F.coalesce("verdict_before", "label"))
    label_delta = F.coalesce("verdict_now", "label") - previous_label
    return (
        lookup_join(facts, latest_verdicts, key, "left")
        .groupBy("calendar_date")
        .agg(
            F.count_if(is_new & F.col("is_alert")).alias("alerts"),
            F.sum(label_delta).alias("total_frauds"),
            count_sum(label_delta, F.col("is_alert")).alias("true_positives"),
        )
    )
