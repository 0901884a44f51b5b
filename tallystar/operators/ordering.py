"""Running totals, lag and exact order statistics that avoid sorting a group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize

KEY_RANGES = 4096
BUCKETS_PER_LOG_UNIT = 64


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum and a ``<name>_overall`` group total for each of ``totals``.

    ``order`` must have no ties in a ``within`` group, and the groups must be low-cardinality, such
    as months. Rows are range-partitioned into evenly sized slices. Running sums are computed per
    slice, then offset by the total of the preceding slices.
    """
    # Range boundaries are sampled, so materialize to ensure both consumers see the same slices.
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = [*within, "_slice"]
    group_window = Window.partitionBy(*within).orderBy("_slice")
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*slice_key)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *slice_key,
            *(
                (F.sum(n).over(cumulative_window) - F.col(n)).alias(f"_before_{n}")
                for n in totals
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in totals
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        n: F.col(f"_before_{n}") + F.sum(value).over(slice_window)
        for n, value in totals.items()
    }
    # Safe to broadcast: offsets has at most one row per shuffle partition plus one per group.
    return (
        partitioned.join(F.broadcast(offsets), slice_key)
        .withColumns(sums)
        .drop("_slice", *(f"_before_{name}" for name in totals))
    )


def key_range_bucket(df: DataFrame, key: str) -> Column:
    """Assign each row to one of ``KEY_RANGES`` equal-width buckets between the min and max key."""
    bounds = df.agg(
        F.struct(F.min(key).alias("low"), F.max(key).alias("high"))
    ).scalar()
    return F.width_bucket(F.col(key), bounds["low"], bounds["high"], KEY_RANGES)


def with_distributed_lag(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
    value: Column,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in the group, or null for the first row.

    Equivalent to ``lag``, for groups too large for one task. ``slices`` must partition each group
    into contiguous ranges of ``order``. The lag is first computed within each slice. Only each
    slice's first and last rows then enter a group-wide window, to fill in the lag across slices.
    """
    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    is_first = F.lag(F.lit(True)).over(slice_window).isNull()
    is_last = F.lead(F.lit(True)).over(slice_window).isNull()
    boundary_window = Window.partitionBy(*group, "_inside").orderBy(*order)
    boundary_lag = F.lag("_value").over(boundary_window)
    return (
        df.withColumns({"_slice": F.struct(*slices), "_value": value})
        .withColumns(
            {
                "previous": F.lag("_value").over(slice_window),
                "_opens": is_first,
                "_inside": F.when(~is_first & ~is_last, F.col("_slice")),
            }
        )
        .withColumn(
            "previous",
            F.when(F.col("_opens"), boundary_lag).otherwise(F.col("previous")),
        )
        .drop("_slice", "_value", "_opens", "_inside")
    )


def order_statistics(
    histogram: DataFrame,
    group: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the exact values at the requested 1-based ranks in each group, sorted ascending.

    ``histogram`` holds each ``value`` in a group with its row count as ``weight`` (0 for nulls).
    ``get_ranks`` maps a group's size to the target ranks. The result has one row per group, with
    the selected values in the sorted array ``picked``.

    Values are first counted in logarithmic buckets, at most a few thousand for monetary amounts.
    Only the distinct values in buckets containing a target rank are then sorted.
    """
    value = F.col("value").cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    # Non-null join keys let both consumers below reuse a single computation of the histogram.
    bucketed = histogram.withColumn("bucket", F.coalesce(bucket, F.lit(0)))
    for column in group:
        bucketed = bucketed.where(F.isnotnull(column))

    bucket_window = Window.partitionBy(*group).orderBy("bucket")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_ranks = F.array(*(rank - F.col("below") for rank in get_ranks(F.col("size"))))
    target_buckets = (
        bucketed.groupBy(*group, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "below": F.sum("weight").over(bucket_window) - F.col("weight"),
                "size": F.sum("weight").over(full_window),
            }
        )
        .withColumn(
            "wanted",
            F.filter(local_ranks, lambda rank: rank.between(1, F.col("weight"))),
        )
        .where(F.size("wanted") > 0)
        .select(*group, "bucket", "wanted")
    )

    value_window = Window.partitionBy(*group, "bucket").orderBy("value")
    cumulative_weight = F.sum("weight").over(
        value_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(target_buckets, [*group, "bucket"])
        .withColumn("reached", cumulative_weight)
        .withColumn("at", F.explode("wanted"))
        .where(
            F.col("at").between(
                F.col("reached") - F.col("weight") + 1, F.col("reached")
            )
        )
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list("value")).alias("picked"))
    )
