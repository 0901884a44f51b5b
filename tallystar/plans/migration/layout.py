"""Cluster the transaction fact table for date range scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import money_sum
from tallystar.functions.flags import is_set
from tallystar.operators.summaries import publish_with_summaries
from tallystar.sources.warehouse import Warehouse, open_target


def hourly_totals(
    facts: DataFrame, first_date_key: int, last_date_key: int
) -> DataFrame:
    """Aggregate transaction volume and fraud counts by hour over an inclusive date key range."""
    return (
        facts.where(F.col("date_key").between(first_date_key, last_date_key))
        .groupBy("date_key")
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("transaction_amount").alias("total_amount"),
            F.count_if(is_set("is_fraud")).alias("fraud_count"),
        )
    )


def clustered_date_scan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_date_key: int = 2024011500,
    last_date_key: int = 2024012123,
) -> DataFrame:
    """Write a copy of the fact table clustered by date key and return its hourly totals for a range.

    The copy is partitioned by day, with files holding sorted, non-overlapping ranges. Partition
    pruning skips other days, and predicate pushdown skips the row groups of other hours.
    """
    warehouse = open_target(spark, target)
    clustered = warehouse.stage(
        "fact_transaction", Warehouse(spark, source)["fact_transaction"]
    )
    publish_with_summaries(warehouse, [clustered])
    days = range(first_date_key // 100, -(-last_date_key // 100) + 1)
    return hourly_totals(
        clustered.table.around(days).read(spark), first_date_key, last_date_key
    )
