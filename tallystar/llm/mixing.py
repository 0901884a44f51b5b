"""Weighted source mixing and shard assignment, using only built-in Spark expressions.

Each source's documents are ordered randomly, concatenated and split into blocks. The source's
target size determines its block quota, over one or more epochs. A tree of multivariate
hypergeometric draws splits these exact quotas across shards. This is equivalent to a global shuffle
of all blocks but only needs counts. Each shard then takes its own range of every source's permuted
blocks and shuffles the resulting documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.llm.columns import null_safe_key, split_words
from tallystar.llm.splitting_tree import split_quotas
from tallystar.llm.steps import materialize_step
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import running_totals

BLOCKS_PER_SHARD = 1024
MIN_SHARDS = 8

# A Mersenne prime. It is coprime to any number of blocks, so multiplying by it permutes them.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: numbered input ``rows``, targets in ``sources``, and sampled ``draws``."""

    rows: DataFrame
    sources: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed documents, with each shard sorted within a single partition.

        A document appears once per ``epoch`` it is sampled in, with its ``shard`` and ``position``
        in that shard. Input columns are preserved unless they have one of these names.
        """
        added_columns = ["epoch", "shard", "position"]
        input_columns = [
            name
            for name in self.rows.schema["row"].dataType.names
            if name.lower() not in added_columns
        ]
        position = (
            F.row_number().over(Window.partitionBy("shard").orderBy("turn", "number"))
            - 1
        )
        return (
            self.rows.select("number", "row")
            .join(self.draws, "number")
            .repartition("shard")
            .sortWithinPartitions("shard", "turn", "number")
            .withColumn("position", position)
            .select(
                *(F.col("row")[name].alias(name) for name in input_columns),
                *added_columns
            )
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size, ``target`` and sampled size ``taken``."""
        copy_counts = self.draws.groupBy("number").agg(F.count("*").alias("copies"))
        return (
            lookup_join(self.rows, self.sources, "source_key")
            .join(copy_counts, "number", "left")
            .select(
                "row.doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.zeroifnull("copies")).alias("taken"),
                "row.source",
            )
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    block_size: int = 4096,
    shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates the fraction ``share`` of the corpus size to sources by weight.

    ``weights`` has columns ``source`` and ``weight``. ``size`` defaults to the word count of
    ``text``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Documents are never split, so a source is within
    half a document of its target, and its documents' sample counts differ by at most one. The
    result depends on the rows and ``seed``, not on partitioning. Sources may be of any size, but
    should number in the thousands at most, because each tree node stores a count per source.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight entries are summed. Rows with null text, or a null or negative size, have size
    0 and are never sampled. Duplicate rows and rows without an id count as separate documents.
    Empty input produces an empty mix.
    """
    if (
        share < 0
        or max_epochs <= 0
        or block_size < 1
        or (shards is not None and shards < 1)
    ):
        raise SettingsError(
            "a mix needs positive epochs, blocks and shards, and no negative share"
        )
    size = F.size(split_words("text")) if size is None else size
    rows = materialize_step(
        documents.select(
            F.struct("*").alias("row"),
            _source_key(),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
            F.monotonically_increasing_id().alias("number"),
        )
    ).rows
    sources = materialize_step(
        _with_quotas(
            _compute_source_targets(rows, weights, share, max_epochs), block_size
        ),
        blocks=F.zeroifnull(F.sum("quota")),
    )
    shards = shards or max(
        MIN_SHARDS, -(-sources.figures["blocks"] // BLOCKS_PER_SHARD)
    )
    first_draw = F.col("first")
    draw_count = F.col("count")
    shard_assignments = split_quotas(
        sources.rows.select("kind", "quota"), shards, seed
    ).select(
        "shard",
        "kind",
        F.explode(F.sequence(first_draw, first_draw + draw_count - 1)).alias("draw"),
    )
    sort_key = F.xxhash64("lot", "epoch", "kind", "middle").alias("turn")
    # Force a merge join: the tree expands from one row, so Spark would broadcast it at any size.
    draws = _sample_blocks(rows, sources.rows, block_size, seed)
    draws = draws.join(shard_assignments.hint("merge"), ["kind", "draw"])
    return MixPlan(
        rows,
        sources.rows,
        materialize_step(draws.select("number", "epoch", "shard", sort_key)).rows,
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def _source_key() -> Column:
    return null_safe_key(F.col("source")).alias("source_key")


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's target, index (``kind``) and total size of prior sources (``before``).

    Sources reach their caps in order of cap-to-weight ratio. Capping a prefix of them and
    redistributing the remainder gives a size per unit of weight. The maximum over all prefixes is
    the level at which redistribution converges (water-filling).
    """
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    by_source = Window.orderBy("source_key")
    cap_ratio = F.try_divide(cap, weight)
    by_ratio_asc = Window.orderBy(cap_ratio.asc_nulls_last(), "source_key")
    by_ratio_desc = Window.orderBy(cap_ratio.desc_nulls_first(), F.desc("source_key"))
    capped_size = F.sum(cap).over(by_ratio_asc) - cap
    remaining_size = (
        F.sum("source_size").over(global_window) * float(share) - capped_size
    )
    size_per_weight = F.zeroifnull(F.max("level").over(global_window))
    return (
        rows.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn(
            "level", F.try_divide(remaining_size, F.sum(weight).over(by_ratio_desc))
        )
        .select(
            "source_key",
            "source_size",
            F.least(cap, weight * size_per_weight).alias("target"),
            (F.row_number().over(by_source) - 1).alias("kind"),
            (F.sum("source_size").over(by_source) - F.col("source_size")).alias(
                "before"
            ),
        )
    )


def _with_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Split targets into ``full_epochs`` plus a ``last_size`` remainder, and add block quotas."""
    target = F.col("target")
    source_size = F.col("source_size")
    full_epochs = F.col("full_epochs")
    return (
        sources.withColumn(
            "full_epochs", F.zeroifnull(F.floor(F.try_divide(target, source_size)))
        )
        .withColumn("last_size", target - full_epochs * source_size)
        .withColumn(
            "quota",
            full_epochs * F.ceil(source_size / block_size)
            + F.ceil(F.col("last_size") / block_size),
        )
    )


def _sample_blocks(
    rows: DataFrame, sources: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return one row per sampled document and epoch, with the ``draw`` index of its block.

    A document belongs to the block containing its midpoint. Blocks are permuted again every epoch.
    """
    non_empty_rows = rows.where(F.col("size") > 0).select(
        "number", "source_key", "size", "lot"
    )
    sort_columns = ["source_key", "lot", "size", "number"]
    cumulative_sizes = running_totals(
        non_empty_rows, sort_columns, {"reached": F.col("size")}
    )

    midpoint = F.col("middle")
    epoch = F.col("epoch")
    full_epochs = F.col("full_epochs")
    epoch_size = F.when(epoch < full_epochs, F.col("source_size")).otherwise(
        F.col("last_size")
    )
    shifted_index = F.floor(midpoint / block_size).cast(
        "decimal(18)"
    ) * _STRIDE + F.xxhash64(F.lit(seed), "source_key", epoch)
    permuted_index = F.pmod(shifted_index, F.ceil(epoch_size / block_size)).cast("long")
    return (
        lookup_join(cumulative_sizes, sources, "source_key")
        .withColumn("middle", F.col("reached") - F.col("before") - F.col("size") / 2)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), full_epochs.cast("int"))))
        .where(midpoint < epoch_size)
        .withColumn(
            "draw", epoch * F.ceil(F.col("source_size") / block_size) + permuted_index
        )
    )
