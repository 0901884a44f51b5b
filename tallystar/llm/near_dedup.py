"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact multiset overlap.

Documents that share a band are candidates. Candidate pairs are never materialized, because one
bucket may hold a third of the corpus. Candidates are compared in tiles of bounded size instead, and
each tile emits at most one edge per document, which is enough to compute connected components.

1. Documents with identical shingles are deduplicated into one node.
2. Each candidate is assigned an *anchor* (``home``): the best-connected node in any of its buckets.
3. An anchor group too large for one tile is salted into slices that each include the anchor.
   Members verified as connected to it (``is_settled``) need not be compared with each other.
4. All other members of a bucket are compared in some tile, so every candidate pair is covered.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.llm.arrays import split_batches_by_size
from tallystar.llm.bags import (
    bag_min_hash,
    compute_lsh_band_keys,
    pairwise_intersection_sizes,
    build_shingle_multisets,
)
from tallystar.llm.columns import document_key
from tallystar.llm.steps import discard, materialize_step
from tallystar.operators.graph import connected_components
from tallystar.operators.joins import lookup_join

_BATCH_BYTES = 2 << 20
_DOCUMENT_KEY_COLUMNS = ["doc", "revision"]
# A document uses one tile slot, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 for a pair at the threshold, and
    1 in 2 million at 0.85. ``tile_size`` is the number of short documents on each side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    tile_size: int = 768

    def __post_init__(self):
        counts = (self.shingle_words, self.bands, self.rows_per_band, self.tile_size)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise SettingsError(
                "near-dedup needs a threshold in (0, 1] and counts above 0"
            )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for every row.

    Two documents share an edge if their multisets of lowercase word shingles have a weighted
    Jaccard similarity at or above the threshold. Each connected component is a cluster. Its
    ``class_id`` is its smallest ``doc_id``, and exactly one row with that id is kept.

    A text shorter than a shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. Repeated rows count as duplicates. A null id is treated as the largest
    id, 2 ** 63 - 1. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(documents, similarity).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps per cluster, with all its columns."""
    representatives = _assign_clusters(documents, similarity).where("kept")
    keyed_rows = documents.select(*document_key(), F.struct("*").alias("row"))
    return (
        keyed_rows.dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        .join(representatives, _DOCUMENT_KEY_COLUMNS, "semi")
        .select("row.*")
    )


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), *document_key(), "text")
    signatures = materialize_step(
        _compute_signatures(texts, similarity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    representative = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "row", "shingles", "bands"))
    nodes = materialize_step(
        signatures.rows.groupBy("bag")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select("bag", "copies", "first.*")
        .withColumnRenamed("row", "node")
    )
    components = connected_components(
        _find_duplicate_edges(nodes.rows, texts, similarity), "node", "root"
    )
    labeled_nodes = materialize_step(
        nodes.rows.join(components, "node", "left").select(
            "bag",
            "copies",
            *_DOCUMENT_KEY_COLUMNS,
            "node",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = labeled_nodes.rows.groupBy("component").agg(
        F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "node")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    clusters_by_bag = lookup_join(
        labeled_nodes.rows.select("bag", "component"), clusters, "component"
    )
    result = materialize_step(
        lookup_join(signatures.rows, clusters_by_bag, "bag").select(
            "doc_id",
            *_DOCUMENT_KEY_COLUMNS,
            F.col("first.doc").alias("class_id"),
            "class_size",
            (F.col("row") == F.col("first.node")).alias("kept"),
        )
    )
    discard(signatures, nodes, labeled_nodes)
    return result.rows


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    num_bands = similarity.bands
    rows_per_band = similarity.rows_per_band

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            multisets = build_shingle_multisets(batch["text"], shingle_words)
            band_keys = compute_lsh_band_keys(
                bag_min_hash(multisets, num_bands * rows_per_band), num_bands
            )
            offsets = np.arange(0, band_keys.size + 1, num_bands, dtype=np.int32)
            yield (
                batch.drop_columns("text")
                .append_column("bag", pa.array(multisets.fingerprints()))
                .append_column("shingles", pa.array(multisets.sizes()))
                .append_column(
                    "bands", pa.ListArray.from_arrays(offsets, band_keys.ravel())
                )
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, doc long, revision long, bag binary, shingles long, bands array<long>",
    )


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``-``root`` edges with the same connectivity as all verified candidate pairs."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    bucket_entries = materialize_step(
        lookup_join(node_buckets, shared_buckets, "bucket")
    )
    load = (1 + F.col("shingles") / _SHINGLES_PER_SLOT) / similarity.tile_size
    node_loads = nodes.select(
        "node", *_DOCUMENT_KEY_COLUMNS, F.least(load, F.lit(1.0)).alias("load")
    )
    candidates = materialize_step(
        _assign_anchors(bucket_entries.rows).join(node_loads, "node")
    )
    # The candidate set grows with the corpus, so force a merge join at every size.
    hinted_candidates = candidates.rows.hint("merge")
    candidate_texts = materialize_step(
        texts.join(hinted_candidates, _DOCUMENT_KEY_COLUMNS)
        .select("node", "text")
        .distinct()
    )

    anchor_edges = materialize_step(
        _verify_tiles(
            _anchor_group_tiles(candidates.rows), candidate_texts.rows, similarity
        )
    )
    is_connected_to_anchor = F.col("root").eqNullSafe(F.col("home"))
    node_roots = anchor_edges.rows.toDF("node", "root").distinct()
    node_groups = lookup_join(
        candidates.rows, node_roots, "node", "left", is_connected_to_anchor
    ).select(
        "node",
        "load",
        F.struct("home", is_connected_to_anchor.alias("is_settled")).alias("party"),
    )
    grouped_entries = materialize_step(
        bucket_entries.rows.select("node", "bucket").join(node_groups, "node")
    )
    group_pairs = materialize_step(_candidate_group_pairs(grouped_entries.rows))
    remaining_edges = _verify_tiles(
        _group_pair_tiles(group_pairs.rows), candidate_texts.rows, similarity
    )
    edges = materialize_step(anchor_edges.rows.union(remaining_edges).distinct())
    discard(
        bucket_entries,
        candidates,
        candidate_texts,
        anchor_edges,
        grouped_entries,
        group_pairs,
    )
    return edges.rows


def _assign_anchors(bucket_entries: DataFrame) -> DataFrame:
    """Assign each node the best-connected node in any of its buckets as its anchor.

    An original is in all the large buckets of its near duplicates, so it becomes their anchor.
    """
    connectivity = bucket_entries.groupBy("node").agg(F.sum("count").alias("reach"))
    bucket_anchors = (
        bucket_entries.join(connectivity, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node")).alias("leader"))
    )
    anchor_candidates = lookup_join(bucket_entries, bucket_anchors, "bucket")
    return anchor_candidates.groupBy("node").agg(F.max("leader")["node"].alias("home"))


def _hash_salt(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_slices)


def _explode_salts(num_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_slices - 1))


def _anchor_group_tiles(candidates: DataFrame) -> DataFrame:
    num_slices = F.col("slices")
    oversized_groups = (
        candidates.groupBy("home")
        .agg(F.ceil(F.sum("load")).alias("slices"))
        .where(num_slices > 1)
    )
    non_anchors = lookup_join(
        candidates.where(F.col("node") != F.col("home")), oversized_groups, "home"
    )
    return (
        non_anchors.select("node", "home", _hash_salt(num_slices).alias("slice"))
        .union(oversized_groups.select("home", "home", _explode_salts(num_slices)))
        .select(
            "node",
            F.xxhash64("home", "slice").alias("tile"),
            (F.col("node") == F.col("home")).alias("leads"),
        )
    )


def _candidate_group_pairs(grouped_entries: DataFrame) -> DataFrame:
    """Return the groups (``other``) to compare each node with, including its own if unsettled."""
    group = F.col("party")
    bucket_groups = grouped_entries.groupBy("bucket", group.alias("other")).count()
    needs_comparison = (group != F.col("other")) | (
        ~group["is_settled"] & (F.col("count") > 1)
    )
    pairs = lookup_join(
        grouped_entries, bucket_groups, "bucket", where=needs_comparison
    )
    return pairs.select("node", "load", "party", "other").distinct()


def _group_pair_tiles(group_pairs: DataFrame) -> DataFrame:
    """Salt both sides of each group pair into slices and build one tile per pair of slices."""
    group = F.col("party")
    other_group = F.col("other")
    group_pairs = group_pairs.withColumn(
        "meeting", F.sort_array(F.array(group, other_group))
    )
    slice_counts = group_pairs.groupBy("meeting").agg(
        F.ceil(F.sum(F.when(group <= other_group, F.col("load")))).alias("lower"),
        F.ceil(F.sum(F.when(group >= other_group, F.col("load")))).alias("upper"),
    )
    num_slices = F.when(group <= other_group, F.col("lower")).otherwise(F.col("upper"))
    num_other_slices = F.when(group <= other_group, F.col("upper")).otherwise(
        F.col("lower")
    )
    slice_pair = F.array(
        F.xxhash64(group, _hash_salt(num_slices)), F.xxhash64(other_group, "slice")
    )
    return (
        lookup_join(group_pairs, slice_counts, "meeting")
        .withColumn("slice", _explode_salts(num_other_slices))
        .select("node", F.xxhash64(F.sort_array(slice_pair)).alias("tile"))
        .withColumn("leads", F.lit(False))
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each node to its component's ``root`` within a tile. A ``leads`` node is a root."""
    shingle_words = similarity.shingle_words
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("node", "ascending")])
        intersections = pairwise_intersection_sizes(
            build_shingle_multisets(tile["text"].combine_chunks(), shingle_words)
        )
        sizes = intersections.diagonal()
        node_ids = tile["node"].to_numpy()
        adjacency = (
            intersections * (numerator + denominator)
            >= np.add.outer(sizes, sizes) * numerator
        )
        root_ids = node_ids[_component_roots(adjacency)]
        return pa.table({"node": node_ids, "root": root_ids}).filter(
            node_ids != root_ids
        )

    tiles_with_text = lookup_join(tiles, texts, "node")
    return tiles_with_text.groupBy("tile").applyInArrow(
        verify_tile, "node long, root long"
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in the connected component of each row of an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(roots)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
