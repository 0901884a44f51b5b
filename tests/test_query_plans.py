"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar.jobs import JOBS
from tallystar.operators.joins import (
    lookup_join,
    bloom_might_contain,
    filter_to_key_range,
)
from tallystar.operators.summaries import publish_with_summaries, stage_summaries
from tallystar.session import scoped_settings
from tallystar.sources.scratch import snapshot
from tallystar.sources.warehouse import Warehouse
from tallystar.streaming.alerts import mule_pairs
from tests import tables
from tests.measure import recorded_tasks

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_SETTINGS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_when_plain_join_does_not(spark, final_plan, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup = (
        spark.range(30_000)
        .groupBy((F.col("id") % 9999).cast("int").alias("key"))
        .count()
    )
    with scoped_settings(spark, SKEW_JOIN_SETTINGS):
        joins = df.join(lookup, "key", how), lookup_join(df, lookup, "key", how)
        baseline, optimized = (joined.groupBy("key").max() for joined in joins)
        assert "skew=true" not in final_plan(baseline)
        assert "skew=true" in final_plan(optimized)
        assert sorted(optimized.collect()) == sorted(baseline.collect())


def test_mule_pairs_uses_skew_join_for_hot_account_and_amount(spark, final_plan):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS transaction_key",
        "1 + int(id % 24) AS step",
        "string(id) AS orig_id",
        "if(id % 3 = 0, 'busy', string(id)) AS mule_id",
        "id % 3 AS amount",
        "id <> 21 AS is_transfer",
    )
    with scoped_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in final_plan(mule_pairs(df, df, 24))


def test_scorecard_reads_three_fact_columns_in_one_scan(spark, sample, final_plan):
    plan = final_plan(JOBS["fraud_scorecard"](spark, sample))
    assert plan.count("FileScan") == 2
    assert (
        "struct<risk_signal_key:bigint,is_fraud:tinyint,is_flagged_fraud:tinyint>"
        in plan
    )


@pytest.mark.parametrize("name", ["top_value_days", "daily_review_queue"])
def test_rank_limits_apply_before_shuffle(spark, sample, final_plan, name):
    lines = final_plan(JOBS[name](spark, sample)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_daily_summary_scans_fact_table_twice(spark, sample, tmp_path):
    fact_count = pq.read_metadata(f"{sample}/fact_transaction.parquet").num_rows
    with recorded_tasks(spark, tmp_path) as tasks:
        JOBS["daily_financial_activity"](spark, sample)
    assert sum(task.rows_read for task in tasks) // fact_count == 2


def test_affected_days_are_computed_once_for_both_summaries(spark, source, tmp_path):
    folder = tables.write_tables(source, fact_transaction=[tables.fact(1)])
    warehouse = Warehouse(spark, folder)
    warehouse.publish(*stage_summaries(warehouse))
    date_key = F.when(F.col("id") > 0, tables.date_key(10))
    affected_dates = spark.range(100_000, numPartitions=1).select(
        date_key.alias("date_key")
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        publish_with_summaries(warehouse, [], affected_dates)
    assert sum(task.rows_read for task in tasks) // 100_000 == 1
    assert warehouse["fact_daily_financial_activity"].count() == 1


def test_date_range_filter_is_pushed_down_to_scan(spark, sample, final_plan):
    plan = final_plan(JOBS["clustered_date_scan"](spark, sample))
    assert "GreaterThanOrEqual(date_key,2024011500)" in plan


def test_key_range_filter_skips_history_outside_increment(spark, tmp_path):
    for start in (0, 1000):
        keys = pa.table({"key": range(start, start + 1000)})
        pq.write_table(keys, tmp_path / f"{start}.parquet")
    # Corrupt the older file's data but leave its footer intact, so the scan fails unless skipped.
    with open(tmp_path / "0.parquet", "r+b") as older_file:
        older_file.seek(4)
        older_file.write(bytes(500))
    increment = spark.range(1500, 1510).toDF("key")
    assert (
        filter_to_key_range(spark.read.parquet(str(tmp_path)), increment, "key").count()
        == 10
    )


@pytest.mark.parametrize(("words", "most"), [(1000, 700), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("tallystar.operators.joins.MAX_FILTER_WORDS", words)
    keys = snapshot(spark.range(-5000, 5000, 20).select(F.col("id").cast("int")))
    df = spark.range(-5000, 5000).select(F.nullif("id", F.lit(1)).alias("id"))
    might_contain = dict(df.select("id", bloom_might_contain(keys, "id")).collect())
    assert all(might_contain[key] for key in range(-5000, 5000, 20))
    assert None not in might_contain.values() and sum(might_contain.values()) <= most


@pytest.mark.parametrize("name", ["staged_fact_upsert", "fact_corrections_merge"])
def test_merge_shuffles_unchanged_facts_only_on_write(spark, source, tmp_path, name):
    folder = tables.write_tables(
        source,
        fact_transaction=[tables.fact(key) for key in range(1, 2001)],
        staged_facts=[tables.staged_fact(key, "f", key, amount=5) for key in (1, 2000)],
        fact_corrections=[
            tables.correction(key, key, 1, new_amount=5) for key in (1, 2000)
        ],
    )
    with scoped_settings(spark, NO_BROADCAST), recorded_tasks(spark, tmp_path) as tasks:
        merged = JOBS[name](spark, folder)
    assert sum(task.rows_shuffled for task in tasks) // 2000 == 1
    assert merged.where("transaction_amount = 5").count() == 2


def test_sender_velocity_deduplicates_ledger_once_and_prunes_memo_column(
    spark, sample, final_plan
):
    plan = final_plan(JOBS["sender_velocity"](spark, sample))
    assert plan.count("FileScan parquet [transaction_key") == 1 and "memo" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "account_key_lookup",
        "approx_similar_merchants",
        "average_daily_balances",
        "band_fraud_exposure",
        "fraud_rule_mining",
        "round_trip_transfers",
    ],
)
def test_jobs_run_without_broadcasts_cross_joins_or_python_udfs(
    spark, sample, final_plan, name
):
    with scoped_settings(spark, NO_BROADCAST):
        plan = final_plan(JOBS[name](spark, sample))
    assert not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )
