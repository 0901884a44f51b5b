"""Community detection by parallel modularity agglomeration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.decimals import count_sum
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import replace_snapshot, snapshot


def find_communities(edges: DataFrame, cohesion: float, min_gain: float) -> DataFrame:
    """Assign a ``community`` to each ``node`` of an undirected graph with integer edge weights.

    Each node starts in its own community. In each iteration, every community whose internal weight
    fraction is below ``cohesion`` selects the neighbour with the highest modularity gain to merge
    with, and the graph is contracted. The graph shrinks geometrically, and iteration stops when the
    total estimated gain falls below ``min_gain``. Modularity discounts edges to high-degree nodes,
    so a hub does not pull the whole graph into one community.
    """
    graph = snapshot(edges, weight=F.sum("weight"))
    assignments = graph.rows.select("node").distinct()
    total_weight = graph.figures["weight"]
    contracted = None
    merge_history = []
    while graph.row_count:
        partners = snapshot(
            _select_merge_partners(graph.rows, total_weight, cohesion),
            gain=F.sum("gain"),
        )
        if not partners.row_count:
            break
        merge_history.append(_resolve_merges(partners.rows))
        if partners.figures["gain"] < min_gain:
            break
        remapped = _apply_merges(
            _apply_merges(graph.rows, merge_history[-1], "node"),
            merge_history[-1],
            "neighbour",
        )
        merged = remapped.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
        graph = contracted = replace_snapshot(contracted, merged)

    assignments = assignments.withColumn("community", F.col("node"))
    for merges in merge_history:
        assignments = _apply_merges(assignments, merges, "community")
    return assignments


def _select_merge_partners(
    edges: DataFrame, total_weight: int, cohesion: float
) -> DataFrame:
    """Select the neighbour with the highest positive gain for each node below ``cohesion``.

    Tie-breaking is symmetric across an edge, so the only possible cycles are mutual pairs.
    """
    is_self_loop = F.col("node") == F.col("neighbour")
    volumes = edges.groupBy("node").agg(
        (F.sum("weight") / total_weight).alias("volume"),
        (count_sum("weight", is_self_loop) / F.sum("weight")).alias("inside"),
    )
    candidates = volumes.where(F.col("inside") < cohesion)
    neighbour_volumes = volumes.select(
        F.col("node").alias("neighbour"), F.col("volume").alias("their_volume")
    )
    gain = 2 * (
        F.col("weight") / total_weight - F.col("volume") * F.col("their_volume")
    )
    tie_break = F.xxhash64(
        F.least("node", "neighbour"), F.greatest("node", "neighbour")
    )
    return (
        lookup_join(
            lookup_join(edges.where(~is_self_loop), candidates, "node"),
            neighbour_volumes,
            "neighbour",
        )
        .where(gain > 0)
        .groupBy("node")
        .agg(F.max(F.struct(gain.alias("gain"), tie_break, "neighbour")).alias("best"))
        .select("node", F.col("best.neighbour").alias("pick"), "best.gain")
    )


def _resolve_merges(partners: DataFrame) -> DataFrame:
    """Map each ``node`` to the root (``into``) of its partner chain, if at most two hops away.

    A root is a node with no partner, or the smaller node of a mutual pair. More distant nodes are
    deferred to the next iteration, which prevents long chains from merging all at once.
    """
    node, partner, second_hop, third_hop = map(
        F.col, ("node", "pick", "second", "third")
    )
    pointers = partners.select("node", "pick")
    chains = lookup_join(pointers, pointers.toDF("pick", "second"), "pick", "left")
    chains = lookup_join(chains, pointers.toDF("second", "third"), "second", "left")
    root = (
        F.when(second_hop.isNull(), partner)
        .when(third_hop.isNull(), second_hop)
        .when(third_hop == partner, F.least(partner, second_hop))
    )
    return chains.select(node, root.alias("into")).where(F.col("into") != node)


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(df, merges.toDF(column, "into"), column, "left")
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")
