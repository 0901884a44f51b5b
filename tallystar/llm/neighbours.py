"""Approximate nearest neighbour search by inner product, using shifted space-filling curves."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.errors import SettingsError
from tallystar.llm.arrays import positions_within_runs
from tallystar.llm.hilbert import Curves
from tallystar.llm.steps import discard, materialize_step
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import running_totals
from tallystar.sources.literals import empty_dataframe

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_CELL, _MAX_CELL = 256, 8192
_QUERIES_PER_TASK = 4096
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found within ``window`` positions, and the measured ``recall``."""

    neighbours: DataFrame
    window: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 8,
    recall: float = 0.97,
    window: int | None = None,
    sample_size: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both DataFrames have ``vec_id`` and ``embedding``. All vectors are range-partitioned and ranked
    by their keys on several Hilbert curves. A query's candidates are the vectors within ``window``
    positions of its key on each curve. They are merged and reranked by exact inner product in
    double precision.

    The required window size depends on how clustered the data is, so ``sample_size`` queries are
    first answered by brute force. If ``window`` is not set, the smallest window that achieves
    ``recall`` on that sample is used. The grids are also fitted on ``sample_size`` vectors.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id. Rows are dropped if the id is null, or if the vector is null, all zeros, contains a
    null or non-finite value, or does not have the most common dimension. Ids are deduplicated by
    keeping the greatest vector. Other columns are ignored. If either input is empty, so is the
    output.
    """
    if (
        min(k, curves, sample_size, 1 if window is None else window) < 1
        or not 0 < recall <= 1
    ):
        raise SettingsError("a search needs counts above 0 and a recall in (0, 1]")
    candidates = materialize_step(_clean_vectors(vectors))
    if not candidates.row_count:
        return SearchResult(
            empty_dataframe(
                vectors.sparkSession, StructType.fromDDL(_NEIGHBOURS_SCHEMA)
            ),
            0,
            1.0,
        )
    indexed_points = _build_hilbert_index(
        candidates.rows, _clean_vectors(queries), curves, sample_size, seed
    )
    candidates.discard()
    index = indexed_points.where(~F.col("is_query"))
    indexed_queries = indexed_points.where("is_query")

    window_sizes = _required_window_sizes(
        index, _collect_sample(indexed_queries, sample_size, seed), k
    )
    if window is None:
        window = max(k + 1, int(np.quantile(window_sizes, recall, method="higher")))
    neighbours = _select_top_k(
        _score_window_candidates(index, indexed_queries, k, window).distinct(), k
    )
    return SearchResult(neighbours, window, float(np.mean(window_sizes <= window)))


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        rows.where(
            F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def _collect_sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    sampled_rows = rows.orderBy(F.xxhash64(F.lit(seed), "id")).limit(size).collect()
    return pa.Table.from_pylist([row.asDict() for row in sampled_rows])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), -1).astype(np.float64)


def _build_hilbert_index(
    candidates: DataFrame,
    queries: DataFrame,
    num_curves: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Return candidates and queries with ``places``, the running candidate count on each curve."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    _, dimension, max_norm = (
        candidates.groupBy(F.size("vector").alias("length"))
        .agg(F.count("*").alias("rows"), F.sqrt(F.max(squared_norm)).alias("longest"))
        .agg(F.max(F.struct("rows", "length", "longest")))
        .first()[0]
    )
    has_valid_dimension = F.size("vector") == dimension
    sample = _to_matrix(
        _collect_sample(candidates.where(has_valid_dimension), sample_size, seed)[
            "vector"
        ]
    )
    curves = Curves.fit(sample, max_norm, num_curves, seed)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            keys = curves.keys(_to_matrix(batch["vector"]), is_query)
            binary_keys = pa.array([[key.tobytes() for key in row] for row in keys])
            yield batch.drop_columns("vector").append_column("keys", binary_keys)

    points = materialize_step(
        candidates.withColumn("is_query", F.lit(False))
        .unionByName(queries.withColumn("is_query", F.lit(True)))
        .where(has_valid_dimension)
    )
    hilbert_keys = materialize_step(
        points.rows.mapInArrow(
            compute_keys, "id long, is_query boolean, keys array<binary>"
        )
    )
    ranked = running_totals(
        hilbert_keys.rows.select(
            "id", "is_query", F.posexplode("keys").alias("curve", "key")
        ),
        order=["key", "id", "is_query"],
        totals={"place": (~F.col("is_query")).cast("long")},
        within=["curve"],
    )
    positions = F.sort_array(F.collect_list(F.struct("curve", "place")))["place"].alias(
        "places"
    )
    join_keys = ["id", "is_query"]
    indexed_points = materialize_step(
        points.rows.join(ranked.groupBy(*join_keys).agg(positions), join_keys)
    )
    discard(points, hilbert_keys)
    return indexed_points.rows


def _required_window_sizes(index: DataFrame, sample: pa.Table, k: int) -> np.ndarray:
    """Return the minimum window size needed to find each true neighbour of the sampled queries."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_scores(sample, pa.table(batch), k).to_batches()

    window_sizes = []
    if len(sample):
        query_positions = dict(
            zip(sample["id"].to_pylist(), _to_matrix(sample["places"]))
        )
        ground_truth = _select_top_k(
            index.select("id", "vector").mapInArrow(score_batches, _SCORES_SCHEMA), k
        )
        neighbours = ground_truth.join(
            index.select(F.col("id").alias("vec_id"), "places"), "vec_id"
        )
        window_sizes = [
            np.abs(query_positions[row.query_id] - row.places).min()
            for row in neighbours.collect()
        ]
    return np.array(window_sizes or [0])


def _score_window_candidates(
    index: DataFrame, queries: DataFrame, k: int, window: int
) -> DataFrame:
    """Partition each curve into cells and score each query in the cells its window overlaps.

    Hot cells are replicated across salt values (``lane``), which bounds both inputs of a task.
    """

    def explode_positions(rows: DataFrame) -> DataFrame:
        return rows.select(
            "id", "vector", F.posexplode("places").alias("curve", "place")
        )

    def get_cell_id(position: Column) -> Column:
        return F.floor(
            F.greatest(position, F.lit(0)) / min(max(window, _MIN_CELL), _MAX_CELL)
        )

    def score_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return _top_k_scores(cell_queries, cell_candidates, k, window)

    position = F.col("place")
    num_salts = F.col("lanes")
    join_keys = ["cell", "curve"]
    overlapping_cells = F.explode(
        F.sequence(get_cell_id(position - window), get_cell_id(position + window))
    )
    query_cells = explode_positions(queries).withColumn("cell", overlapping_cells)
    salt_counts = materialize_step(
        query_cells.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
        )
    ).rows
    query_side = lookup_join(query_cells, salt_counts, join_keys).withColumn(
        "lane", F.pmod(F.xxhash64("id"), num_salts)
    )
    index_side = lookup_join(
        explode_positions(index).withColumn("cell", get_cell_id(position)),
        salt_counts,
        join_keys,
    )
    index_side = index_side.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Both sides derive from one DataFrame, so re-alias the columns to avoid ambiguous references.
    query_side, index_side = (
        side.toDF(*side.columns).groupBy(*join_keys, "lane")
        for side in (query_side, index_side)
    )
    return query_side.cogroup(index_side).applyInArrow(score_cell, _SCORES_SCHEMA)


def _top_k_scores(
    queries: pa.Table, candidates: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return the top ``k`` candidates for each query, restricted to its window if one is given.

    Matrix multiplication rounds differently by position, which would break ties arbitrarily. It is
    only used to build a shortlist, which is then rescored by summing in dimension order.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    candidate_ids = candidates["id"].to_numpy()
    candidate_matrix = (
        _to_matrix(candidates["vector"]).T.copy()
        if len(candidates)
        else np.empty((0, 0))
    )
    norms = np.linalg.norm(candidate_matrix, axis=0)
    for start in range(0, len(queries) if len(candidates) else 0, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["id"].to_numpy()
        query_matrix = _to_matrix(batch["vector"])
        is_eligible = query_ids[:, None] != candidate_ids
        if window is not None:
            query_positions = batch["place"].to_numpy()[:, None]
            candidate_positions = candidates["place"].to_numpy()
            is_eligible &= (candidate_positions >= query_positions - window) & (
                candidate_positions <= query_positions + window
            )
        approx_scores = np.where(is_eligible, query_matrix @ candidate_matrix, -np.inf)
        kth_index = max(len(candidate_ids) - k, 0)
        tolerance = 1e-12 * np.linalg.norm(query_matrix, axis=1) * norms.max()
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
        )
        row, column = np.nonzero(is_eligible & (approx_scores >= threshold[:, None]))

        exact_scores = np.zeros(len(row))
        for query_axis, candidate_axis in zip(query_matrix.T, candidate_matrix):
            exact_scores += query_axis[row] * candidate_axis[column]
        top_k = np.lexsort((candidate_ids[column], -exact_scores, row))[
            positions_within_runs(np.bincount(row)) < k
        ]
        results.append(
            (query_ids[row[top_k]], candidate_ids[column[top_k]], exact_scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
