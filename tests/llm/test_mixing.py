import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from tallystar.llm import jobs
from tallystar.llm.mixing import mix_sources
from tallystar.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.compare import bag, records
from tests.llm.corpus import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def reference_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate by weight, repeatedly capping sources at 3x their size and reallocating the rest."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_sample(*params: int):
        return sample_hypergeometric(
            *(F.lit(param).cast("long") for param in params), F.col("id")
        )

    counts = dict(
        spark.range(20_000)
        .groupBy(draw_sample(20, 12, 11).alias("k"))
        .count()
        .collect()
    )
    assert counts.keys() <= set(range(3, 12))
    for k in range(3, 12):
        probability = comb(12, k) * comb(8, 11 - k) / comb(20, 11)
        assert counts.get(k, 0) / 20_000 == pytest.approx(probability, abs=0.012)
    large_samples = spark.range(300).select(
        draw_sample(4_000_000, 2_000_000, 2_000_000).alias("k")
    )
    mean, stddev = large_samples.agg(F.mean("k"), F.std("k")).first()
    assert mean == pytest.approx(1_000_000, abs=120) and stddev == pytest.approx(
        500, rel=0.2
    )


@pytest.mark.parametrize("shards", [1, 7, 150])
def test_split_quotas_assigns_each_item_once_to_balanced_shards(spark, shards):
    quotas = [700, 0, 1, 45, 254]
    assignments = split_quotas(
        make_dataframe(spark, list(enumerate(quotas)), "kind int, quota long"),
        shards,
        0,
    )
    items, shard_sizes = [], Counter()
    for shard, kind, start, count in assignments.collect():
        items += [(kind, item) for item in range(start, start + count)]
        shard_sizes[shard] += count
    assert sorted(items) == [
        (kind, n) for kind, quota in enumerate(quotas) for n in range(quota)
    ]
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_targets_are_reallocated_and_met_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(10)
    counts = {"B": 300, "a": 4, "b": 30, "é": 60, "￮": 50, "😀": 2, None: 40}
    rows = [
        (s, "w " * rng.randrange(60))
        for s, count in counts.items()
        for _ in range(count)
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*rows, ("", None), ("a", ""), ("B", "w " * 5000)])
    ]
    rows += [(None, "b", "no id"), *[(9000, "é", "twice over")] * 2]
    make_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents")
    usage = defaultdict(list)
    for row in records(jobs.source_mix(spark, str(tmp_path))):
        usage[row["source"]].append(row)

    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    targets = reference_allocation(
        sizes, {source: 1 + n % 3 for n, source in enumerate(["", *counts])}
    )
    assert sum(map(len, usage.values())) == len(rows)
    for source, source_rows in usage.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        abs_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert abs_error <= max(row["size"] for row in source_rows) / 2 + 1e-6
        copies = {row["taken"] / row["size"] for row in source_rows if row["size"]} or {
            0
        }
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1


def test_shards_are_mixed_shuffled_and_independent_of_partitioning(spark, plans):
    rows = [(n, "rare" if n % 5 == 0 else "common", "w " * 10) for n in range(2000)]
    documents = make_dataframe(spark, [*rows, (-1, "unlisted", "w")], DOCUMENT_SCHEMA)
    documents = documents.selectExpr("*", "'old' AS shard", "1 AS size", "2 AS number")
    weights = make_dataframe(
        spark, [("rare", 1), ("common", 1)], "source string, weight int"
    )
    first, second = (
        mix_sources(
            documents.repartition(n), weights, block_size=20, shards=4
        ).documents()
        for n in (1, 6)
    )
    assert first.columns[3:] == ["size", "number", "epoch", "shard", "position"]
    assert bag(first) == bag(second)
    assert bag(first, "source") == {("rare",): 1000, ("common",): 1000}
    for shard in range(4):
        shard_rows = [row for row in records(first) if row["shard"] == shard]
        assert [row["position"] for row in shard_rows] == list(range(len(shard_rows)))
        assert len(shard_rows) == pytest.approx(500, abs=6)
        assert 30 < sum(row["source"] == "rare" for row in shard_rows[:100]) < 70
    # Row order is preserved even when the shard and position columns are not selected.
    assert first.select("doc_id").collect() == [
        (row["doc_id"],) for row in records(first)
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(first))


def test_handles_empty_input(spark):
    empty_df = make_dataframe(spark, [], DOCUMENT_SCHEMA)
    mix = mix_sources(empty_df, empty_df.select("source", F.lit(1).alias("weight")))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
