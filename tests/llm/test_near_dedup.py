import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm.bags import (
    Multisets,
    bag_min_hash,
    pairwise_intersection_sizes,
    build_shingle_multisets,
)
from tallystar.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_dataframe,
    random_words,
)


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force(texts: list[str]) -> list[int]:
    multisets, cluster_ids = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            5 * (multisets[a] & multisets[b]).total()
            >= 4 * (multisets[a] | multisets[b]).total()
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [3]),
        ([5, 1, 9], [6, 2, 1]),
        ([1000, 1], [777, 300]),
        ([1] * 40 + [2], [2] * 41),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    elements = np.random.default_rng(0).integers(0, 2**63, len(one)).astype(np.uint64)
    multisets = Multisets(
        2, np.repeat([0, 1], len(one)), np.tile(elements, 2), np.array(one + other)
    )
    signature_a, signature_b = bag_min_hash(multisets, 4096)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.025)


def test_signature_is_independent_of_batch():
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 500,
        " ".join(random_words(random.Random(6), 40_000)),
    ]
    batch_signatures = bag_min_hash(build_shingle_multisets(pa.array(texts), 5), 125)
    for text, signature in zip(texts, batch_signatures):
        single_multiset = build_shingle_multisets(pa.array([text], pa.string()), 5)
        assert (bag_min_hash(single_multiset, 125) == signature).all()


def test_intersection_sizes_count_repeated_shingles():
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(4000))) for _ in range(8)]
    texts += ["", " ", "a b", "A  b ", "la " * 50, "la " * 9]
    expected = [[(shingles(a) & shingles(b)).total() for a in texts] for b in texts]
    assert (
        pairwise_intersection_sizes(
            build_shingle_multisets(pa.array(texts), 5)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("tile_size", [768, 8])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_size):
    rng = random.Random(8)
    original = random_words(rng, 150)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    outliers = [apply_random_edits(rng, original, 5) for _ in range(6)]
    word_lists = [
        original,
        *edit_chain,
        *outliers,
        *(apply_random_edits(rng, words, 1) for words in outliers),
    ]
    word_lists += [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(70)
    ]
    word_lists += [passage + random_words(rng, rng.randrange(4, 40)) for _ in range(30)]
    word_lists += [passage[:8] * repeats for repeats in (3, 10, 11)]
    rng.shuffle(word_lists)
    texts = list(map(" ".join, word_lists))
    cluster_ids = brute_force(texts)
    expected = [
        (n, root_id, cluster_ids.count(root_id), n == root_id)
        for n, root_id in enumerate(cluster_ids)
    ]
    documents = make_dataframe(spark, list(enumerate(texts)))
    config = SimilarityConfig(tile_size=tile_size)
    assert bag(cluster_near_duplicates(documents, config)) == Counter(expected)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    rng = random.Random(9)
    long_doc = random_words(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "a b")] * 3,
        (None, "A B"),
        (None, "alone"),
    ]
    rows += [
        (4, "a c"),
        (5, " ".join(long_doc)),
        (6, " ".join(apply_random_edits(rng, long_doc, 100))),
    ]
    rows += [(7, " ".join(long_doc[:30_000] + random_words(rng, 30_000)))]
    documents = make_dataframe(spark, rows).selectExpr(
        "*", "1 AS kept", "2 AS row", "3 AS doc"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert bag(deduplicated_df, "doc_id") == Counter(
        [(1,), (4,), (4,), (None,), (5,), (7,)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [])).isEmpty()
