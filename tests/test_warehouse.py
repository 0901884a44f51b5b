import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallystar.errors import PublishError, SettingsError
from tallystar.model import DayPartitionLayout
from tallystar.session import run_concurrently, scoped_settings
from tallystar.sources.catalog import create_views
from tallystar.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    partitioned_snapshot,
)
from tallystar.sources.warehouse import RETAINED_COMMITS, Warehouse
from tests import tables
from tests.measure import recorded_tasks


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_staged_tables_are_invisible_until_published_atomically(spark, target):
    warehouse = Warehouse(spark, target)
    staged = warehouse.stage_all({"a": spark.range(2), "b": spark.range(3)})
    assert "a" not in Warehouse(spark, target)
    assert ids(warehouse.preview(*staged)["a"]) == [0, 1]
    warehouse.publish(*staged)
    assert [Warehouse(spark, target)[name].count() for name in "ab"] == [2, 3]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.publish(warehouse.stage("t", spark.range(2)))
    old_df, (old_folder,) = warehouse["t"], warehouse.files("t").folders
    warehouse.publish(warehouse.stage("t", old_df.withColumn("id", F.col("id") + 10)))
    assert (ids(old_df), ids(warehouse["t"])) == ([0, 1], [10, 11])
    assert warehouse.unused_folders() == [old_folder]


def test_append_to_plain_parquet_table_leaves_original_files_unchanged(spark, target):
    spark.range(2).write.parquet(f"{target}/t")
    warehouse = Warehouse(spark, target)
    staged = warehouse.stage_append("t", spark.range(5, 6))
    assert ids(Warehouse(spark, target)["t"]) == [0, 1]
    warehouse.publish(staged)
    assert ids(Warehouse(spark, target)["t"]) == [0, 1, 5]
    assert ids(spark.read.parquet(f"{target}/t")) == [0, 1]


def test_reads_latest_commit_and_expires_old_commits(spark, target):
    warehouse = Warehouse(spark, target)
    stale_writer = Warehouse(spark, target)
    for batch_id in range(25):
        warehouse.publish(progress={"stream": batch_id})
    assert Warehouse(spark, target).progress == {"stream": 24}
    assert len(list(Path(target).glob("_commits/*.json"))) == RETAINED_COMMITS
    with pytest.raises(PublishError):
        stale_writer.publish()


def test_second_concurrent_writer_fails_with_commit_conflict(spark, target):
    first = Warehouse(spark, target)
    second = Warehouse(spark, target)
    first.publish(first.stage("t", spark.range(1)))
    with pytest.raises(PublishError):
        second.publish(second.stage("t", spark.range(5)))
    assert ids(Warehouse(spark, target)["t"]) == [0]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, target):
    def overwrite_partitions(days: set[int], df) -> None:
        warehouse.publish(
            warehouse.stage_instead("t", warehouse.files("t").around(days), df)
        )

    warehouse = Warehouse(spark, target)
    warehouse.publish(
        warehouse.stage(
            "t", spark.range(3), layout=DayPartitionLayout("id % 3", ("id",))
        )
    )
    overwrite_partitions({0}, spark.range(3, 4))
    retained_files = [file for file in warehouse["t"].inputFiles() if "day=0" in file]
    overwrite_partitions({1, 2}, spark.range(4, 5))
    assert ids(warehouse["t"]) == [3, 4]
    assert retained_files and set(retained_files) < set(warehouse["t"].inputFiles())


def test_partitioned_append_evaluates_input_once(spark, target, tmp_path):
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        warehouse.stage(
            "t", spark.range(3), layout=DayPartitionLayout("id % 3", ("id",))
        )
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        warehouse.publish(warehouse.stage_append("t", spark.range(3, 1003)))
    assert sum(task.rows_read for task in tasks) == 1000
    assert ids(warehouse.files("t").around({1}).read(spark)) == list(range(1, 1003, 3))


def test_clone_is_relocatable_and_appends_leave_source_unchanged(
    spark, source, tmp_path
):
    original = Warehouse(
        spark, tables.write_tables(source, fact_transaction=[tables.fact(1)])
    )
    clone = Warehouse(spark, str(tmp_path / "a copy"))
    clone.adopt(original, ["fact_transaction"])
    with_boolean_flag = original["fact_transaction"].withColumn("is_fraud", F.lit(True))
    clone.publish(clone.stage_append("fact_transaction", with_boolean_flag))

    create_views(
        Warehouse(spark, shutil.copytree(tmp_path / "a copy", tmp_path / "elsewhere"))
    )
    assert sorted(spark.sql("SELECT is_fraud FROM fact_transaction").collect()) == [
        (0,),
        (1,),
    ]
    assert not any(
        "a%20copy" in file for file in spark.table("fact_transaction").inputFiles()
    )
    assert original["fact_transaction"].count() == 1
    spark.catalog.dropTempView("fact_transaction")


def test_stage_split_routes_each_row_to_one_table_and_allows_empty_output(
    spark, target
):
    warehouse = Warehouse(spark, target)
    matched, unmatched = warehouse.stage_split(
        "a", spark.range(3), F.nullif("id", F.lit(1)) == 0, "b"
    )
    assert (ids(matched.rows), ids(unmatched.rows)) == ([0], [1, 2])
    warehouse.publish(*warehouse.stage_split("a", spark.range(2), F.lit(True), "b"))
    assert (ids(warehouse["a"]), ids(warehouse["b"])) == ([0, 1], [])


def test_compaction_merges_appends_into_one_folder(spark, target):
    warehouse = Warehouse(spark, target)
    for size in (1, 0, 2):
        warehouse.publish(warehouse.stage_append("t", spark.range(size)))
    assert len(warehouse.files("t").folders) == 2
    warehouse.compact("t")
    assert len(warehouse.files("t").folders) == 1 and ids(warehouse["t"]) == [0, 0, 1]


def test_small_folder_compaction_skips_large_folders(spark, target, monkeypatch):
    monkeypatch.setattr("tallystar.sources.warehouse.MAX_FOLDERS", 3)
    warehouse = Warehouse(spark, target)
    for size in (1, 5000, 1, 1):
        warehouse.publish(
            warehouse.stage_append("t", spark.range(size, numPartitions=1))
        )
    large_folder = warehouse.files("t").folders[1]
    warehouse.gather_small_folders("t")
    assert (
        warehouse.files("t").folders[:-1] == (large_folder,)
        and warehouse["t"].count() == 5003
    )


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(SettingsError, match="no table ledger"):
        Warehouse(spark, target)["ledger"]


def fake_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    assert scratch_folder(fake_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/t"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
            scratch_folder(fake_session(master, None))


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
    assert ids(unscoped_df) == [0]
    assert not Path(urlparse(scoped_df.inputFiles()[0]).path).exists()


@pytest.mark.parametrize("size", [0, 1000])
def test_partitioned_snapshot_supports_partition_pruning(spark, tmp_path, size):
    df = spark.range(size).selectExpr("nullif(id, 0) < 10 AS is_small", "id")
    with scratch_scope():
        snapshot = partitioned_snapshot(df, "is_small")
        with recorded_tasks(spark, tmp_path) as tasks:
            small_ids = ids(snapshot.rows.where("is_small"))
        assert small_ids == list(range(size))[1:10]
        assert sum(task.rows_read for task in tasks) == len(small_ids)
        assert snapshot.row_count == size and ids(snapshot.rows) == list(range(size))


def test_scoped_settings_are_restored_on_exit(spark):
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.ansi.enabled")
    with scoped_settings(spark, dict(zip(conf_keys, ("3", "false")))):
        assert spark.conf.get(conf_keys[0]) == "3"
    assert [spark.conf.get(key, None) for key in conf_keys] == ["8", None]
