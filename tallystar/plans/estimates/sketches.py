"""Estimates from mergeable sketches, which shuffle a fixed number of bytes per group and task."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import from_cents, money_sum, to_cents
from tallystar.functions.steps import step_date
from tallystar.operators.facts import with_calendar_date
from tallystar.operators.ledger import deduplicate_transactions, filter_money_movements
from tallystar.sources.warehouse import Warehouse, open_target

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
HLL_PRECISION = 14

# At 99% confidence, these KLL sizes keep the rank error below 0.14% and 0.018% of the rows.
MEDIAN_SKETCH_SIZE = 2048
PERCENTILE_SKETCH_SIZE = 16384

# With this many counters, the frequency error is at most 0.03% of the total row count.
TRACKED_RECEIVERS = 10_000

QUANTILES_PERMILLE = (500, 900, 950, 990, 999)
ACTIVE_WINDOWS = (1, 7, 30)
SENDER_SKETCHES = "daily_sender_sketches"


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)


def _amount_sketch(amount_col: str, sketch_size: int) -> Column:
    """Build a KLL sketch of the amounts, or return null if there are none.

    Amounts are stored as integer cents, whereas ``percentile_approx`` would use doubles.
    """
    return F.when(
        F.count(amount_col) > 0,
        F.kll_sketch_agg_bigint(to_cents(amount_col), sketch_size),
    )


def _amount_quantile(sketch_col: str, rank: float) -> Column:
    return from_cents(F.kll_sketch_get_quantile_bigint(sketch_col, F.lit(rank)))


def approx_daily_activity(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transactions by day and type in a single shuffle.

    Transaction counts and totals are exact; the median and distinct account counts are approximate.
    """
    tables = Warehouse(spark, source)
    distinct_counts = {
        f"distinct_{side}_accounts": F.hll_sketch_estimate(
            _distinct_sketch(f"{side}_account_key")
        )
        for side in ("orig", "dest")
    }
    group_cols = ["calendar_date", "transaction_type_key"]
    return (
        with_calendar_date(tables["fact_transaction"], tables["dim_date"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("transaction_amount").alias("total_amount"),
            _amount_sketch("transaction_amount", MEDIAN_SKETCH_SIZE).alias("amounts"),
            *(estimate.alias(name) for name, estimate in distinct_counts.items()),
        )
        .withColumn("median_amount", _amount_quantile("amounts", 0.5))
        .select(
            *group_cols,
            "transaction_count",
            "total_amount",
            "median_amount",
            *distinct_counts,
        )
    )


def approx_amount_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by type, for threshold tuning."""
    percentiles = [
        F.struct(
            F.lit(p).alias("permille"),
            _amount_quantile("amounts", p / 1000).alias("amount"),
        )
        for p in QUANTILES_PERMILLE
    ]
    return (
        deduplicate_transactions(
            filter_money_movements(Warehouse(spark, source)["ledger"]),
            "type_code",
            "amount",
        )
        .groupBy("type_code")
        .agg(
            F.count("*").alias("transaction_count"),
            _amount_sketch("amount", PERCENTILE_SKETCH_SIZE).alias("amounts"),
        )
        .select("type_code", "transaction_count", F.inline(F.array(*percentiles)))
        .select("type_code", "permille", "transaction_count", "amount")
    )


def approx_heavy_receivers(
    spark: SparkSession, source: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: receivers with at least ``min_share`` of all transactions.

    A top-k sketch avoids grouping by receiver. The cutoff is 90% of ``min_share``, which leaves a
    margin larger than the sketch's error.
    """
    cutoff = 0.9 * min_share
    k = int(2 / cutoff)
    max_items_tracked = max(TRACKED_RECEIVERS, int(50 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col("dest_id"), F.lit(k), F.lit(max_items_tracked)
    )
    transactions = Warehouse(spark, source)["ledger"].where(
        F.col("dest_id").isNotNull()
    )
    return (
        deduplicate_transactions(transactions, "dest_id")
        .agg(top_k.alias("heaviest"), F.count("*").alias("total_transactions"))
        .select(
            F.inline("heaviest").alias("dest_id", "estimated_count"),
            "total_transactions",
        )
        .where(F.col("estimated_count") >= F.col("total_transactions") * cutoff)
    )


def approx_rolling_senders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day distinct senders for each day with transactions.

    Writes one HLL sketch per day, a few kilobytes each, to ``daily_sender_sketches``. The rolling
    counts are computed from these sketches alone; use ``active_senders`` for other date ranges.
    """
    ledger = filter_money_movements(Warehouse(spark, source)["ledger"])
    warehouse = open_target(spark, target)
    sketches = warehouse.stage(
        SENDER_SKETCHES,
        deduplicate_transactions(ledger, step_date().alias("calendar_date"), "orig_id")
        .groupBy("calendar_date")
        .agg(
            F.count("*").alias("transaction_count"),
            _distinct_sketch("orig_id").alias("senders"),
        ),
    )
    warehouse.publish(sketches)

    age = F.col("age")
    return (
        sketches.rows.withColumn(
            "age", F.explode(F.lit(list(range(max(ACTIVE_WINDOWS)))))
        )
        .groupBy(F.date_add("calendar_date", age).alias("calendar_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            *(
                _estimate_senders(age < days).alias(f"senders_{days}d")
                for days in ACTIVE_WINDOWS
            ),
        )
        .where(F.col("transaction_count").isNotNull())
    )


def active_senders(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row with the estimated distinct ``senders`` in an inclusive date range."""
    in_range = F.col("calendar_date").between(start_date, end_date)
    return sketches.agg(_estimate_senders(in_range).alias("senders"))


def _estimate_senders(condition: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col("senders"))))
