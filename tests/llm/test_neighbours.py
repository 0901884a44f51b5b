from itertools import product

import numpy as np
import pytest

from tallystar.llm import jobs, neighbours
from tallystar.llm.hilbert import hilbert_keys
from tallystar.llm.neighbours import nearest_neighbours
from tests.compare import bag, query, records
from tests.llm.corpus import make_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbour_pairs(
    vectors: np.ndarray, query_stride: int, k: int
) -> set[tuple[int, int]]:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {
        (row, int(vec_id))
        for row in range(0, len(vectors), query_stride)
        for vec_id in top_k[row]
    }


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_small_window_reaches_target_recall_on_unnormalized_clustered_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 10)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=3000)]
    vectors += rng.normal(0, 0.15, vectors.shape)
    vectors *= rng.uniform(0.8, 1.2, (3000, 1))
    df = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = nearest_neighbours(df, df.where("vec_id % 10 = 0"), k=10, sample_size=100)
    ground_truth = exact_neighbour_pairs(vectors, 10, 10)
    recall = len(
        ground_truth & set(bag(result.neighbours, "query_id", "vec_id"))
    ) / len(ground_truth)
    assert recall >= 0.9 and result.recall == pytest.approx(recall, abs=0.05)
    assert result.window < 100


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    df = make_dataframe(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "1 AS score", "2 AS id")
    neighbours_df = nearest_neighbours(
        df, df.where("vec_id = 1 OR vec_id > 9")
    ).neighbours
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 5, -1.0),
    ]
    for vectors, queries in ((df.limit(0), df), (df, df.limit(0))):
        empty_df = nearest_neighbours(vectors, queries).neighbours
        assert empty_df.dtypes == neighbours_df.dtypes and empty_df.isEmpty()


def test_recall_and_exact_scores_on_sample_data(spark, sample):
    embeddings = query(sample, "SELECT embedding FROM embeddings ORDER BY vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    rows = records(jobs.embedding_neighbours(spark, sample))
    ground_truth = exact_neighbour_pairs(vectors, 20, 20)
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row["query_id"], row["vec_id"]) for row in rows}
    ) >= 0.9 * len(ground_truth)
    for row in rows:
        assert (
            row["score"]
            == np.cumsum(vectors[row["query_id"]] * vectors[row["vec_id"]])[-1]
        )
