"""The two summary fact tables: activity by day and type, and revenue by day and merchant."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.decimals import count_sum, money_sum, percent, divide_and_round
from tallystar.functions.flags import isin_integers, is_set
from tallystar.model import (
    FACT_DAILY_ACTIVITY,
    FACT_MERCHANT_REVENUE,
    FACT_TRANSACTION,
    MONEY,
    RATIO,
    SUMMARY_TABLES,
    DayPartitionLayout,
    TableSpec,
)
from tallystar.operators.conform import conform_to_schema
from tallystar.operators.facts import filter_by_type_flag, with_calendar_date
from tallystar.operators.ordering import order_statistics
from tallystar.session import run_concurrently
from tallystar.sources.warehouse import Draft, Progress, Warehouse, cast_to_schema

DAY_KEY = "activity_date_key"
AMOUNT = "transaction_amount"
_SUMMARY_SOURCE_TABLES = (
    "fact_transaction",
    "dim_date",
    "dim_transaction_type",
    "dim_account",
)
# A summary is initially unpartitioned and gets partitioned by day on its first refresh.
SUMMARY_PARTITION_LAYOUT = DayPartitionLayout(
    f"coalesce({DAY_KEY} div 100, 0)", (DAY_KEY,)
)


def _with_day_key(summary: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Key each day by its first hour, so it matches exactly one row of the hourly ``dim_date``."""
    first_hour = F.min_by("date_key", F.struct("step_number", "date_key")).alias(
        DAY_KEY
    )
    return summary.join(
        dim_date.groupBy("calendar_date").agg(first_hour), "calendar_date"
    )


def _mean_amount() -> Column:
    return divide_and_round(F.sum(AMOUNT), F.count(AMOUNT), MONEY)


def _median_amounts(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    middle_values = order_statistics(
        histogram,
        group_cols,
        lambda n: [F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1],
    )
    median = divide_and_round(F.col("picked")[0] + F.col("picked")[1], F.lit(2), MONEY)
    return middle_values.select(*group_cols, median.alias("median_amount"))


def daily_activity(facts: DataFrame, tables: Warehouse) -> DataFrame:
    """Aggregate ``facts`` by day and type, with an exact median and exact distinct account counts.

    There are only a few, very large groups. Distinct counts are shuffled by account and all other
    measures come from a histogram of amounts. This scans the facts twice but avoids processing an
    entire group in a single task.
    """
    dim_date = tables["dim_date"]
    # Backfilled facts can have a null type. Use null-safe keys so joins do not drop that group.
    type_col = "transaction_type_key"
    null_safe_keys = {
        "type_key": F.zeroifnull(type_col),
        "has_type": F.isnotnull(type_col),
    }
    dated_facts = with_calendar_date(facts, dim_date).withColumns(null_safe_keys)
    group_cols = ["calendar_date", *null_safe_keys]
    # Grouping by the flags prevents per-branch column pruning, so all branches reuse one shuffle.
    value = F.col("value")
    row_count = F.col("count")
    is_fraud = F.col("is_fraud")
    flags = (is_set(flag).alias(flag) for flag in ("is_fraud", "is_flagged_fraud"))
    histogram = (
        dated_facts.groupBy(*group_cols, F.col(AMOUNT).alias("value"), *flags)
        .count()
        .withColumn("weight", F.when(value.isNotNull(), row_count).otherwise(0))
    )
    measures = histogram.groupBy(*group_cols).agg(
        F.sum(row_count).alias("transaction_count"),
        money_sum(value * row_count).alias("total_amount"),
        divide_and_round(money_sum(value * row_count), F.sum("weight"), MONEY).alias(
            "avg_amount"
        ),
        F.max(value).alias("max_amount"),
        count_sum(row_count, is_fraud).alias("fraud_count"),
        money_sum(value * row_count, is_fraud).alias("fraud_amount"),
        count_sum(row_count, F.col("is_flagged_fraud")).alias("flagged_count"),
    )
    # Compute distinct counts separately to avoid shuffling the other measures with every account.
    distinct_counts = dated_facts.groupBy(*group_cols).agg(
        F.count_distinct("orig_account_key").alias("distinct_orig_accounts"),
        F.count_distinct("dest_account_key").alias("distinct_dest_accounts"),
    )
    summary = (
        measures.join(distinct_counts, group_cols)
        .join(_median_amounts(histogram, group_cols), group_cols, "left")
        .withColumn(
            "fraud_rate_pct", percent("fraud_count", "transaction_count", RATIO)
        )
        .withColumn(type_col, F.when(F.col("has_type"), F.col("type_key")))
    )
    return _with_day_key(summary, dim_date).select(*FACT_DAILY_ACTIVITY.attributes)


def revenue_by_merchant_version(
    facts: DataFrame,
    tables: Warehouse,
    period_cols: list[Column | str],
    *measures: Column,
) -> DataFrame:
    """Aggregate revenue by ``period_cols`` and ``merchant_account_key``, and add ``merchant_id``.

    Revenue is any transaction of a revenue-bearing type paid to an account version of class
    MERCHANT. Facts are pre-aggregated before the account lookup to avoid skew: even the largest
    merchant joins as one row per period.
    """
    revenue_facts = filter_by_type_flag(
        facts, tables["dim_transaction_type"], "is_revenue_bearing"
    )
    merchants = (
        tables["dim_account"]
        .where(F.col("account_class") == "MERCHANT")
        .select(
            F.col("account_key").alias("merchant_account_key"),
            F.col("account_id").alias("merchant_id"),
        )
    )
    return (
        with_calendar_date(revenue_facts, tables["dim_date"])
        .groupBy(*period_cols, F.col("dest_account_key").alias("merchant_account_key"))
        .agg(*measures)
        .join(merchants, "merchant_account_key")
    )


def merchant_revenue(facts: DataFrame, tables: Warehouse) -> DataFrame:
    """Aggregate the revenue in ``facts`` by day and merchant version."""
    summary = revenue_by_merchant_version(
        facts,
        tables,
        ["calendar_date"],
        F.count("*").alias("payment_count"),
        money_sum(AMOUNT).alias("gross_revenue"),
        _mean_amount().alias("avg_ticket_value"),
        F.max(AMOUNT).alias("max_ticket_value"),
        F.count_distinct("orig_account_key").alias("distinct_payers"),
    )
    return _with_day_key(summary, tables["dim_date"]).select(
        *FACT_MERCHANT_REVENUE.attributes
    )


_BUILDERS: dict[str, Callable[[DataFrame, Warehouse], DataFrame]] = {
    FACT_DAILY_ACTIVITY.name: daily_activity,
    FACT_MERCHANT_REVENUE.name: merchant_revenue,
}


def summary_table(
    tables: Warehouse, spec: TableSpec, load_ts: datetime | None = None
) -> DataFrame:
    """Build a full summary table, including the load timestamp."""
    return conform_to_schema(
        _BUILDERS[spec.name](tables["fact_transaction"], tables), spec, load_ts
    )


def hours_to_refresh(changed_facts: DataFrame, dim_date: DataFrame) -> dict[int, int]:
    """Map every ``date_key`` in the days affected by ``changed_facts`` to its day partition."""
    days = with_calendar_date(changed_facts.select("date_key").distinct(), dim_date)
    hours = dim_date.join(days.select("calendar_date"), "calendar_date", "left_semi")
    # Safe to collect: at most 24 keys per calendar day.
    return dict(hours.selectExpr("date_key", FACT_TRANSACTION.layout.day).collect())


def stage_refresh(
    tables: Warehouse,
    target: Warehouse,
    spec: TableSpec,
    day_by_key: Mapping[int, int],
    load_ts: datetime | None = None,
) -> Draft:
    """Recompute the summary days in ``day_by_key`` from ``tables`` and stage them in ``target``.

    Medians and distinct counts are non-additive, so each affected day is fully recomputed. Only
    those days are read from the fact table, and the summary's other partitions are not rewritten.
    """
    partitions = set(day_by_key.values())
    pruned_facts = (
        tables.files("fact_transaction").around(partitions).read(tables.spark)
    )
    facts = pruned_facts.where(isin_integers("date_key", day_by_key))
    target_files = replace(
        target.files(spec.name).around(partitions), layout=SUMMARY_PARTITION_LAYOUT
    )
    target_spec = replace(
        spec, attributes={n: target_files.schema[n].dataType for n in spec.attributes}
    )
    refreshed_rows = conform_to_schema(
        _BUILDERS[spec.name](facts, tables), target_spec, load_ts
    )
    unchanged_rows = target_files.read(target.spark).where(
        ~isin_integers(DAY_KEY, day_by_key) | F.isnull(DAY_KEY)
    )
    return target.stage_instead(
        spec.name,
        target_files,
        unchanged_rows.union(cast_to_schema(refreshed_rows, target_files.schema)),
    )


def stage_summaries(
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    specs: Sequence[TableSpec] = SUMMARY_TABLES,
) -> list[Draft]:
    """Stage a full rebuild of the summaries from a warehouse or a warehouse preview."""

    def stage_summary(spec: TableSpec) -> Draft:
        return warehouse.stage(spec.name, summary_table(warehouse, spec, load_ts))

    return run_concurrently(
        warehouse.spark, (partial(stage_summary, spec) for spec in specs)
    )


def publish_with_summaries(
    warehouse: Warehouse,
    drafts: Sequence[Draft],
    touched: DataFrame | None = None,
    load_ts: datetime | None = None,
    progress: Progress | None = None,
) -> None:
    """Publish star schema changes and update the existing summaries in a single commit.

    Summaries are refreshed incrementally for the day of each ``date_key`` in ``touched``, or fully
    rebuilt if it is None. A summary stored without its source tables was derived from another
    warehouse and is left unchanged.
    """
    preview, specs = warehouse.preview(*drafts), [
        s for s in SUMMARY_TABLES if s.name in warehouse
    ]
    if specs and not all(name in preview for name in _SUMMARY_SOURCE_TABLES):
        specs = []
    if touched is None:
        summaries = stage_summaries(preview, load_ts, specs)
    elif specs and touched.head():
        day_by_key = hours_to_refresh(touched, preview["dim_date"])
        tasks = (
            partial(stage_refresh, preview, preview, s, day_by_key, load_ts)
            for s in specs
        )
        summaries = run_concurrently(preview.spark, tasks)
    else:
        summaries = []
    warehouse.publish(*drafts, *summaries, progress=progress)
