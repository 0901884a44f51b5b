"""Join helpers for cases where both sides can be large."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.sources.scratch import Snapshot, materialize

# The Bloom filter uses 16 bits per key, stored in 64-bit words, and is capped at 8 MB.
MAX_FILTER_WORDS = 1 << 20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on the ``on`` columns and ``where``, allowing Spark to split skewed keys in ``df``.

    No broadcast hint is used, so Spark only broadcasts a side below the session's size threshold.
    Above it, adaptive query execution (AQE) splits skewed partitions, but only if both sides come
    directly from a shuffle and no downstream operator relies on the join's partitioning.
    Aggregating the lookup by the join key just before the join, or the result just after it,
    silently disables this optimisation. Also joining on a hash of the key leaves the result
    unchanged and gives the join its own partitioning, so it can always be split.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_field = df.schema[join_keys[0]]
    conditions = [F.col(key) == F.col(lookup_aliases[key]) for key in join_keys]
    conditions.append(
        F.hash(key_field.name)
        == F.hash(F.col(lookup_aliases[key_field.name]).try_cast(key_field.dataType))
    )
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(lookup_aliases), conditions, how).drop(
        *lookup_aliases.values()
    )


def bloom_might_contain(keys: Snapshot, key: str) -> Column:
    """Return a non-null Bloom filter predicate for whether the integer ``key`` may be in ``keys``.

    Use it to drop non-matching rows before a join's shuffle. There are no false negatives, and the
    join removes false positives. The filter size is capped, so very large key sets only increase
    the false positive rate.
    """
    num_words = min(keys.row_count // 4 + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(F.col(key).try_cast("long"))
    one = F.lit(1).cast("long")
    word_index = (F.shiftrightunsigned(key_hash, 18) % num_words).cast("int")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    zero_words = keys.rows.sparkSession.range(num_words, numPartitions=1).withColumn(
        "bits", F.lit(0)
    )
    word_masks = zero_words.union(keys.rows.select(word_index, mask))
    words = word_masks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bitset = F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    return (
        materialize(words.agg(bitset.alias("words")))
        .scalar()[word_index]
        .bitwiseAND(mask)
        == mask
    )


def filter_to_key_range(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``history`` to the ``key`` range of a small incremental ``batch``.

    The bounds are collected first because only literals are pushed down to the Parquet scan. When
    keys increase over time, this skips old files entirely.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return history.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))
