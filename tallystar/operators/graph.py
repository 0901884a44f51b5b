"""Iterative graph algorithms on DataFrames.

A graph is a DataFrame of edges from ``node`` to ``neighbour``; undirected graphs list both
directions. Every algorithm runs to convergence, with no depth limit. Messages are sent along edges
with a skew-tolerant join and aggregated map-side, so a hub is never processed by a single task.

Each pass chains several iterations into one query plan, so Spark shuffles or broadcasts the edges
only once. Passes are checkpointed to shared storage, so losing an executor costs at most one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import (
    Snapshot,
    replace_snapshot,
    materialize,
    read_snapshots,
    snapshot,
)

STEPS_PER_PASS = 6


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Return each edge in both directions."""
    directions = [(src_col, dst_col), (dst_col, src_col)]
    edge_structs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in directions
    ]
    return edges.select(F.inline(F.array(*edge_structs)), *extra_cols)


def send_to_neighbours(edges: DataFrame, messages: DataFrame) -> DataFrame:
    """Send each node's message along its outgoing edges. The output ``node`` is the recipient."""
    return (
        lookup_join(edges, messages, "node")
        .drop("node")
        .withColumnRenamed("neighbour", "node")
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Self-loops are not allowed.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected Components
    in MapReduce and Beyond". The edge count never grows, and a chain of n nodes takes about
    log n passes.
    """

    def get_min_parents(pointers: DataFrame, key: str) -> DataFrame:
        return pointers.groupBy(F.col("child").alias(key)).agg(
            F.min("parent").alias("lowest")
        )

    child = F.col("child")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    pointers = edges.select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    )
    state = None
    while state is None or state.figures["moves"]:
        large_star = lookup_join(
            pointers, get_min_parents(pointers, "parent"), "parent", "left"
        ).select(
            child,
            F.coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        small_star = (
            lookup_join(large_star, get_min_parents(large_star, "child"), "child")
            .groupBy(
                F.when(parent == min_parent, child).otherwise(parent).alias("child"),
                min_parent.alias("parent"),
            )
            .agg(F.bool_or(F.col("moved") | (parent != min_parent)).alias("moved"))
        )
        state = replace_snapshot(state, small_star, moves=F.count_if("moved"))
        pointers = state.rows.drop("moved")
    nodes = F.explode(F.array(child, parent))
    return pointers.select(nodes.alias("node"), parent.alias("component")).distinct()


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources`` on an undirected graph.

    Returns each reachable ``node`` with its distance in ``hops`` and the smallest ``source`` at
    that distance. A neighbour of the frontier is at most one level behind it, so only the last two
    levels are carried between passes, rather than the full visited set.
    """
    # Zero-cost self-loops preserve the state of visited nodes through the same join.
    endpoints = F.explode(F.array("node", "neighbour")).alias("neighbour")
    cost = (F.col("node") != F.col("neighbour")).cast("int")
    edge_snapshot = snapshot(
        edges.select("node", endpoints).distinct().withColumn("cost", cost)
    )
    hops = F.col("hops")
    state = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    ).distinct()
    level, pass_snapshots = 0, []
    while not pass_snapshots or pass_snapshots[-1].figures["depth"] == level:
        previous_depth = level if pass_snapshots else -1
        for _ in range(STEPS_PER_PASS):
            candidate = F.struct((hops + F.col("cost")).alias("hops"), "source")
            state = (
                send_to_neighbours(edge_snapshot.rows, state)
                .where((F.col("cost") == 0) | (hops == level))
                .groupBy("node")
                .agg(F.min(candidate).alias("best"))
                .select("node", "best.*")
            )
            level += 1
        flagged = state.withColumn("is_new", hops > previous_depth)
        pass_snapshots.append(snapshot(flagged, depth=F.max(hops)))
        state = pass_snapshots[-1].rows.where(hops >= level - 1).drop("is_new")
    edge_snapshot.discard()
    return read_snapshots(pass_snapshots).where("is_new").drop("is_new")


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the nodes in an undirected graph's k-core, with their ``degree`` within the core.

    Each iteration prunes nodes with fewer than ``k`` remaining neighbours. The node set can only
    shrink, so the algorithm has converged when a pass leaves the node count unchanged. Edges of
    pruned nodes are dropped between passes.
    """

    def filter_by_degree(active_edges: DataFrame) -> DataFrame:
        degrees = active_edges.groupBy("node").agg(F.count("*").alias("degree"))
        return degrees.where(F.col("degree") >= k)

    core = filter_by_degree(edges)
    state = None
    edge_snapshot = None
    while True:
        for _ in range(STEPS_PER_PASS):
            core = filter_by_degree(send_to_neighbours(edges, core.select("node")))
        previous_count = state.row_count if state else None
        state = replace_snapshot(state, core)
        core = state.rows
        if state.row_count in (0, previous_count):
            return core
        for endpoint in ("node", "neighbour"):
            edges = lookup_join(
                edges, core.select(F.col("node").alias(endpoint)), endpoint, "semi"
            )
        edge_snapshot = replace_snapshot(edge_snapshot, edges)
        edges = edge_snapshot.rows


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute weighted PageRank, with each ``rank`` accurate to the relative ``tolerance``.

    ``edges`` must be distinct and have a positive ``weight``. Each node starts with one unit of
    residual mass. Every iteration adds the residual to the node's score and pushes the damped
    fraction to its neighbours. The normalised scores are the ranks, so dangling nodes need no
    special handling.

    The residual bounds the error. If no node's residual exceeds some fraction of its initial unit,
    no score can grow by more than that fraction. The same holds relative to a node's average mass
    per iteration, which lets hubs converge in a number of iterations independent of graph size.
    The convergence check combines both bounds.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise SettingsError(
            "PageRank needs a damping below 1 and a tolerance above 0 to converge"
        )
    nodes, transitions = _build_transition_edges(edges, damping)
    score = F.col("tally")
    residual = F.col("mass")
    is_carry_edge = F.isnull("share")
    node_scores = nodes.select(
        "node", F.lit(0.0).alias("tally"), F.lit(1.0).alias("mass")
    )
    update_aggs = [
        F.sum(F.when(is_carry_edge, score + residual)).alias("tally"),
        F.zeroifnull(F.sum(residual * F.col("share"))).alias("mass"),
    ]
    state, iterations = None, 0
    while state is None or (state.row_count and state.figures["error"] > tolerance):
        for _ in range(STEPS_PER_PASS):
            node_scores = (
                send_to_neighbours(transitions.rows, node_scores)
                .groupBy("node")
                .agg(*update_aggs)
            )
        iterations += STEPS_PER_PASS
        error_bound = F.max(2 * residual / (1 + score / iterations))
        state = replace_snapshot(
            state,
            node_scores,
            error=error_bound * (1 + tolerance),
            total=F.sum(score + residual),
        )
        node_scores = state.rows
    transitions.discard()
    rank = (score + residual) / state.figures["total"]
    return node_scores.join(nodes, "node").select(
        F.col("name").alias("node"), rank.alias("rank")
    )


def _build_transition_edges(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, Snapshot]:
    """Assign numeric node IDs and compute each edge's damped transition probability, ``share``.

    Numeric IDs are used because nodes are shuffled dozens of times. Each node also gets a self-loop
    with a null ``share``, which carries its accumulated score through the same join.
    """
    edge_snapshot = snapshot(edges)
    endpoints = F.stack(F.lit(2), "node", "weight", "neighbour", F.lit(None)).alias(
        "name", "sent"
    )
    nodes = materialize(
        edge_snapshot.rows.select(endpoints)
        .groupBy("name")
        .agg(F.sum("sent").cast("double").alias("sent"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    indexed_edges = lookup_join(
        edge_snapshot.rows, nodes.toDF("node", "sent", "source"), "node"
    )
    indexed_edges = lookup_join(
        indexed_edges, nodes.drop("sent").toDF("neighbour", "sink"), "neighbour"
    )
    damped_edges = indexed_edges.select(
        "source", "sink", F.col("weight") / F.col("sent") * damping
    )
    transitions = damped_edges.union(nodes.select("node", "node", F.lit(None)))
    return nodes, replace_snapshot(
        edge_snapshot, transitions.toDF("node", "neighbour", "share")
    )
