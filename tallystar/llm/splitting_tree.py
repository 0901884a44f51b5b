"""Randomly split exact quotas across shards using a tree of multivariate hypergeometric draws."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.columns import evaluate_once

_LEVELS_PER_SHUFFLE = 6
# Beyond this many standard deviations from the mean, probabilities are below double precision.
_TAIL_CUTOFF = 12


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute ``quota`` items of each ``kind`` across shards whose sizes differ by at most one.

    Each tree node holds the counts for a range of shards and samples the counts for its left half
    without replacement. Each output row assigns ``count`` items of a ``kind`` to a ``shard``,
    starting at the zero-based offset ``first``. A kind's ranges are disjoint and sum to its quota.
    """
    counts = F.sort_array(
        F.collect_list(F.struct("kind", F.col("quota").cast("long").alias("n")))
    )
    nodes = quotas.agg(counts["n"].alias("counts")).select(
        F.lit(0).cast("long").alias("low"),
        F.lit(num_shards).cast("long").alias("high"),
        "counts",
        F.transform("counts", lambda count: count * 0).alias("firsts"),
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            # Set the partition count explicitly, or AQE would coalesce the rows before they fan out.
            shuffle_partitions = int(
                quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            nodes = nodes.repartition(min(shuffle_partitions, 1 << level), "low")
        nodes = _split_nodes(nodes, seed)
    ranges = F.transform(
        "counts", lambda count, kind: F.struct(kind, F.col("firsts")[kind], count)
    )
    return nodes.select(
        F.col("low").cast("int").alias("shard"),
        F.inline(ranges).alias("kind", "first", "count"),
    ).where(F.col("count") > 0)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    ``successes`` is the number of success items in the ``population``. The result is deterministic
    for a given ``seed``.

    Uses weighted reservoir sampling over the possible outcomes, deriving each weight from the
    previous one, so the weights do not need to be normalized first.
    """
    size, n_good, n_draws = (
        col.cast("double") for col in (population, successes, draws)
    )
    rate = F.zeroifnull(F.try_divide(n_good, size))
    variance = (
        n_draws
        * rate
        * (1 - rate)
        * F.zeroifnull(F.try_divide(size - n_draws, size - 1))
    )
    margin = _TAIL_CUTOFF * (F.sqrt(variance) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(n_draws * rate - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(n_draws * rate + margin))

    def make_state(choice: Column, probability: Column) -> Column:
        return F.struct(choice.alias("choice"), probability.alias("share"))

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / float(1 << 53)
        choice = F.when(uniform < acc["share"], outcome).otherwise(acc["choice"])
        numerator = (n_good - outcome) * (n_draws - outcome)
        weight = (
            acc["share"]
            * numerator
            / ((outcome + 1) * (size - n_good - n_draws + outcome + 1))
        )
        return make_state(choice, weight / (1 + weight))

    outcomes = F.sequence(lower_bound.cast("long"), upper_bound.cast("long"))
    return F.aggregate(
        outcomes, make_state(F.lit(0).cast("long"), F.lit(1.0)), update_reservoir
    )["choice"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    low, high, counts, offsets, left = map(
        F.col, ("low", "high", "counts", "firsts", "left")
    )
    total = F.col("total")
    middle = F.shiftright(low + high, 1)
    per_shard = F.call_function("div", total, high - low)
    left_size = per_shard * (middle - low) + F.least(total % (high - low), middle - low)

    def make_state(population: Column, draws: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("pool"), draws.alias("wanted"), samples.alias("taken")
        )

    def draw(acc: Column, count: Column) -> Column:
        population = acc["pool"]
        draws = acc["wanted"]
        samples = acc["taken"]
        draw_seed = F.xxhash64(F.lit(seed), low, high, F.size(samples))
        return evaluate_once(
            sample_hypergeometric(population, count, draws, draw_seed),
            lambda n: make_state(
                population - count, draws - n, F.array_append(samples, n)
            ),
        )

    def make_node(*fields: Column) -> Column:
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, nodes.columns))
        )

    empty = F.array().cast("array<long>")
    right = F.zip_with(counts, left, lambda count, left_count: count - left_count)
    right_offsets = F.zip_with(
        offsets, left, lambda offset, left_count: offset + left_count
    )
    children = F.array(
        make_node(low, middle, left, offsets),
        make_node(middle, high, right, right_offsets),
    )
    return (
        nodes.withColumn(
            "total", F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
        )
        .withColumn(
            "left",
            F.aggregate(counts, make_state(total, left_size, empty), draw)["taken"],
        )
        .select(F.inline(children))
        .where(low < high)
    )
