"""Find merchants with overlapping payers using a set-similarity join with prefix filtering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.functions.decimals import count_sum
from tallystar.functions.flags import null_as_false
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import filter_merchant_payments
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse


def approx_similar_merchants(
    spark: SparkSession,
    source: str,
    *,
    min_payers: int = 5,
    min_similarity_pct: int = 20
) -> DataFrame:
    """Find merchant pairs with similar payer sets, which may indicate linked businesses.

    Uses Jaccard similarity. The filters only prune pairs that cannot reach the threshold, so there
    are no false negatives:

    - Size filter: merchants of very different sizes cannot be similar, so the join key includes a
      size bucket.
    - Prefix filter: each merchant's most frequent payers, too few to produce a match on their own,
      form a suffix (``is_held_back``) that is excluded from candidate generation. A payer common
      to all merchants therefore generates no candidates.
    - Verification: suffix payers are looked up only for pairs that could still reach the threshold.
    """
    if not 0 < min_similarity_pct <= 100:
        raise SettingsError("min_similarity_pct must be between 1 and 100")
    payments = filter_merchant_payments(Warehouse(spark, source)["ledger"])
    # At similarity t, the smaller merchant shares at least 2t / (1 + t) of its payers.
    suffix_pct = min(min_similarity_pct, 50)
    merchant_payers = materialize(
        _flag_frequent_payers(
            payments.select("merchant_id", "orig_id").distinct(), suffix_pct
        )
        .where(F.col("payers") >= min_payers)
        .select("merchant_id", "orig_id", "payers", "held_back", "is_held_back")
    )
    small = merchant_payers.toDF(
        "small", "orig_id", "small_payers", "held_back", "is_held_back"
    )
    large = merchant_payers.select(
        F.col("merchant_id").alias("large"),
        "orig_id",
        F.col("payers").alias("large_payers"),
    )
    small_size = F.col("small_payers")
    large_size = F.col("large_payers")
    shared = F.col("shared")

    def meets_threshold(overlap: Column) -> Column:
        return overlap * 100 >= (small_size + large_size - overlap) * min_similarity_pct

    is_smaller = (small_size < large_size) | (
        (small_size == large_size) & (F.col("small") < F.col("large"))
    )
    size_buckets = F.sequence(
        _size_bucket(small_size), _size_bucket(small_size * 100 / min_similarity_pct)
    )
    pair_cols = ["small", "large", "small_payers", "large_payers"]
    candidates = (
        lookup_join(
            small.where(~F.col("is_held_back")).withColumn(
                "size_class", F.explode(size_buckets)
            ),
            large.withColumn("size_class", _size_bucket(large_size)),
            ["orig_id", "size_class"],
            where=is_smaller & meets_threshold(small_size),
        )
        .groupBy(*pair_cols, "held_back")
        .agg(F.count("*").alias("shared"))
        .where(meets_threshold(shared + F.col("held_back")))
        .drop("held_back")
    )
    suffix_payers = small.where("is_held_back").select("small", "orig_id")
    suffix_matches = lookup_join(suffix_payers, candidates, "small").join(
        large, ["large", "orig_id"], "left_semi"
    )
    return (
        candidates.union(suffix_matches.select(*pair_cols, F.lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum(shared).alias("shared"))
        .where(meets_threshold(shared))
        .select(
            F.least("small", "large").alias("merchant_a"),
            F.greatest("small", "large").alias("merchant_b"),
            shared.alias("shared_payers"),
            (shared / (small_size + large_size - shared)).alias("similarity"),
        )
    )


def _size_bucket(payer_count: Column) -> Column:
    return F.floor(F.log2(payer_count))


def _flag_frequent_payers(merchant_payers: DataFrame, max_pct: int) -> DataFrame:
    """Count each merchant's ``payers`` and flag up to ``max_pct`` percent, most frequent first.

    A payer's frequency (``reach``) is the number of merchants it pays. The cutoff comes from a
    frequency histogram, which avoids sorting all of a merchant's payers in a single task.
    """
    frequencies = merchant_payers.groupBy("orig_id").agg(F.count("*").alias("reach"))
    with_frequency = lookup_join(merchant_payers, frequencies, "orig_id")
    running_window = Window.partitionBy("merchant_id").orderBy(F.desc("reach"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_limit = (
        F.sum("count").over(running_window) * 100
        <= F.sum("count").over(full_window) * max_pct
    )
    cutoffs = (
        with_frequency.groupBy("merchant_id", "reach")
        .count()
        .withColumn("fits", within_limit)
        .groupBy("merchant_id")
        .agg(
            F.sum("count").alias("payers"),
            count_sum("count", F.col("fits")).alias("held_back"),
            F.min(F.when(F.col("fits"), F.col("reach"))).alias("held_from"),
        )
    )
    is_suffix = null_as_false(F.col("reach") >= F.col("held_from"))
    return lookup_join(with_frequency, cutoffs, "merchant_id").withColumn(
        "is_held_back", is_suffix
    )
