"""Distributed ordering operators must match plain windows, which process a group in one task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallystar.operators.ordering import (
    key_range_bucket,
    order_statistics,
    running_totals,
    with_distributed_lag,
)
from tallystar.session import scoped_settings
from tests.compare import bag, records


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about a third of its rows in group 0 and a third in step 0."""

    def skewed_key(seed: int, cardinality: int):
        bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cardinality * 3 // 2))
        return F.when(bucket < cardinality, bucket).otherwise(0)

    value = F.pmod(F.xxhash64("id"), F.lit(2000)) - 500
    return spark.range(3000).withColumns(
        {"group": skewed_key(1, 20), "step": skewed_key(2, 30), "value": value}
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_totals_match_window_sum_across_partitions(spark, rows, within):
    order_by = [F.desc("value"), "id"]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = running_totals(rows, order_by, {"total": F.col("value")}, within)
    assert len(actual.inputFiles()) == 8
    window = Window.partitionBy(*within)
    total = F.sum("value")
    expected = rows.select(
        "id", total.over(window.orderBy(*order_by)), total.over(window)
    )
    assert bag(actual, "id", "total", "total_overall") == bag(expected)


def test_distributed_lag_matches_window_lag_within_and_across_buckets(rows):
    order_by = ["step", "id"]
    nullable_value = F.nullif(F.col("value") % 5, F.lit(0))
    window = Window.partitionBy("group").orderBy(*order_by)
    expected = rows.select("id", F.lag(nullable_value).over(window))
    for bucket in (F.floor(F.col("id") / 400), key_range_bucket(rows, "id")):
        actual = with_distributed_lag(
            rows, ["group"], order_by, [F.col("step"), bucket], nullable_value
        )
        assert bag(actual, "id", "previous") == bag(expected)


def test_order_statistics_match_full_sort(rows):
    histogram = rows.groupBy("group", "value").agg(F.count("*").alias("weight"))
    actual = order_statistics(
        histogram, ["group"], lambda n: [F.lit(1), F.ceil(n / 3), n, n]
    )
    all_rows = records(rows)
    for row in records(actual):
        values = sorted(
            other["value"] for other in all_rows if other["group"] == row["group"]
        )
        assert row["picked"] == [
            values[0],
            values[(len(values) - 1) // 3],
            values[-1],
            values[-1],
        ]
    assert actual.count() == 20
