"""Structural analysis of the account transfer graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import (
    count_sum,
    high_precision_percent,
    money_sum,
    percent,
)
from tallystar.operators import graph
from tallystar.operators.communities import find_communities
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import deduplicate_transactions, filter_transfers
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse

EDGE_COLUMNS = ("orig_id", "dest_id")


def _transfers(spark: SparkSession, source: str) -> DataFrame:
    return filter_transfers(Warehouse(spark, source)["ledger"])


def _undirected_edges(spark: SparkSession, source: str) -> DataFrame:
    """Return undirected edges with ``transfers`` and ``frauds`` counted over both directions."""
    edges = deduplicate_transactions(
        _transfers(spark, source), *EDGE_COLUMNS, "is_fraud"
    )
    return materialize(
        graph.symmetrize_edges(edges, *EDGE_COLUMNS, "is_fraud")
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("transfers"), F.count_if("is_fraud").alias("frauds"))
    )


def fraud_rings(spark: SparkSession, source: str) -> DataFrame:
    """Return the accounts in each fraud ring, with the ring's size and transfer totals.

    A ring is a connected component of fraudulent transfers, identified by its smallest account id.
    """
    frauds = materialize(
        deduplicate_transactions(
            _transfers(spark, source).where("is_fraud"), *EDGE_COLUMNS, "amount"
        )
    )
    members = graph.connected_components(frauds, *EDGE_COLUMNS).toDF(
        "account_id", "ring_id"
    )
    sent_totals = frauds.groupBy(F.col("orig_id").alias("account_id")).agg(
        F.count("*").alias("transfers"), F.sum("amount").alias("amount")
    )
    rings = (
        members.join(sent_totals, "account_id", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_size"),
            F.sum("transfers").alias("ring_transfers"),
            money_sum("amount").alias("ring_amount"),
        )
    )
    return lookup_join(members, rings, "ring_id")


def account_flow_rank(
    spark: SparkSession, source: str, *, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each account's PageRank, weighting edges by transfer amount."""
    positive_transfers = _transfers(spark, source).where(F.col("amount") > 0)
    flows = (
        deduplicate_transactions(positive_transfers, *EDGE_COLUMNS, "amount")
        .groupBy(*EDGE_COLUMNS)
        .agg(F.sum("amount"))
    )
    ranks = graph.page_rank(
        flows.toDF("node", "neighbour", "weight"), damping, tolerance
    )
    return ranks.toDF("account_id", "flow_rank")


def fraud_proximity(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's hop distance to the nearest receiver of a fraudulent transfer.

    Edges are treated as undirected. Accounts with no path to such a suspect are omitted.
    """
    edges = _transfers(spark, source)
    suspects = edges.where("is_fraud").select(F.col("dest_id").alias("node"))
    nearest_suspects = graph.nearest_sources(
        graph.symmetrize_edges(edges, *EDGE_COLUMNS), suspects
    )
    return nearest_suspects.toDF("account_id", "hops", "nearest_suspect_id")


def dense_transfer_core(
    spark: SparkSession, source: str, *, min_partners: int = 3
) -> DataFrame:
    """Return the accounts in the k-core of the transfer graph, where k is ``min_partners``.

    Each has at least k counterparties in the core, so funds can circulate without leaving it.
    """
    edges = _undirected_edges(spark, source)
    node_stats = edges.groupBy("node").agg(F.count("*"), F.sum("frauds"))
    core = graph.k_core(edges.select("node", "neighbour"), min_partners).join(
        node_stats, "node"
    )
    return core.toDF("account_id", "core_partners", "all_partners", "fraud_transfers")


def transfer_communities(
    spark: SparkSession, source: str, *, cohesion: float = 0.7, min_gain: float = 0.01
) -> DataFrame:
    """Assign each account to a transfer graph community and report the community's fraud rate.

    A community is identified by its smallest account id and grows until the internal share of its
    members' transfers reaches ``cohesion``. ``community_transfers`` have at least one endpoint in
    the community; ``internal_transfers`` have both. Fraud metrics cover all community transfers.
    """
    edges = _undirected_edges(spark, source)
    weighted_edges = edges.select(
        "node", "neighbour", F.col("transfers").alias("weight")
    )
    members = materialize(find_communities(weighted_edges, cohesion, min_gain))
    labelled_edges = lookup_join(edges, members, "node")
    labelled_edges = lookup_join(
        labelled_edges, members.toDF("neighbour", "their_community"), "neighbour"
    )

    is_internal = F.col("community") == F.col("their_community")
    # Internal edges appear in both directions; keep one to avoid double counting.
    transfer_stats = (
        labelled_edges.where(~is_internal | (F.col("node") < F.col("neighbour")))
        .groupBy("community")
        .agg(
            F.sum("transfers").alias("community_transfers"),
            count_sum("transfers", is_internal).alias("internal_transfers"),
            F.sum("frauds").alias("fraud_transfers"),
        )
    )
    communities = (
        members.groupBy("community")
        .agg(F.min("node").alias("community_id"), F.count("*").alias("community_size"))
        .join(transfer_stats, "community")
        .withColumns(
            {
                "internal_pct": percent("internal_transfers", "community_transfers"),
                "fraud_rate_pct": high_precision_percent(
                    "fraud_transfers", "community_transfers"
                ),
            }
        )
    )
    enriched_members = lookup_join(members, communities, "community")
    return enriched_members.drop("community").withColumnRenamed("node", "account_id")
