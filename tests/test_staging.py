"""Tests for loading staged files with mixed schemas."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar.errors import SchemaError
from tallystar.plans import loading, migration
from tallystar.plans.loading.mixed_files import load_stage
from tallystar.sources.staging import file_groups
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_rows
from tests.tables import fact, staged_fact

BOTH_ORDERS = pytest.mark.parametrize("order", [1, -1])


def stage(source: Path, name: str, files: list[pa.Table], **other_tables) -> str:
    folder = tables.write_tables(source, **other_tables)
    (source / f"{name}.parquet").unlink()
    (source / name).mkdir(exist_ok=True)
    for index, table in enumerate(files):
        pq.write_table(table, source / name / f"{index}.parquet")
    return folder


def fact_table(*rows: dict) -> pa.Table:
    return tables.arrow_table("fact_transaction", list(rows))


def staged_fact_table(*rows: dict) -> pa.Table:
    return tables.arrow_table("staged_facts", list(rows))


@BOTH_ORDERS
def test_full_load_resolves_schema_per_file(spark, source, target, order):
    complete = fact_table(fact(1, location_key=4), fact(2, location_key=None))
    files = [complete, fact_table(fact(3)).drop_columns("location_key")]
    folder = stage(source, "fact_transaction", files[::order])
    migration.warehouse_load(spark, folder, target, database="mixed")
    expected = [(1, 4), (2, None), (3, -1)]
    assert_rows(
        spark.table("mixed.fact_transaction"), "transaction_key location_key", expected
    )

    stage(
        source,
        "fact_transaction",
        [complete, complete.drop_columns("transaction_amount")][::order],
    )
    with pytest.raises(SchemaError, match="transaction_amount"):
        migration.warehouse_load(spark, folder, target, database="mixed")


@BOTH_ORDERS
def test_backfills_resolve_schema_per_file(spark, source, target, order):
    with_location = staged_fact_table(staged_fact(1, "a", 1)).append_column(
        "LOCATION_KEY", pa.array([4])
    )
    files = [
        with_location,
        staged_fact_table(staged_fact(2, "b", 2, amount=5), staged_fact(3, "b", 3)),
    ]
    folder = stage(
        source, "staged_facts", files[::order], fact_transaction=[fact(1), fact(2)]
    )
    jobs = {
        loading.load_by_name: -1,
        loading.staged_file_load: -1,
        loading.staged_fact_upsert: 1,
    }
    for job, expected_location in jobs.items():
        job(spark, folder, f"{target}/{job.__name__}")
        loaded = Warehouse(spark, f"{target}/{job.__name__}")["fact_transaction"]
        assert_rows(
            loaded,
            "transaction_key location_key",
            [(1, 4), (2, expected_location), (3, -1)],
        )

    stage(
        source,
        "staged_facts",
        [with_location, files[1].drop_columns("transaction_amount")][::order],
    )
    for job in (loading.load_by_name, loading.staged_fact_upsert):
        with pytest.raises(SchemaError, match="transaction_amount"):
            job(spark, folder)
    history = loading.staged_file_load(spark, folder)
    assert_rows(
        history,
        "source_file status rows_loaded",
        [("a", "LOADED", 1), ("b", "FAILED", 0)],
    )


def test_load_stage_rejects_only_invalid_files(spark, source, target):
    valid = fact_table(fact(1), fact(2))
    overflow_keys = pa.array([3, 2**63], pa.uint64())
    files = {
        "good [1]": valid,
        "short": valid.drop_columns("date_key"),
        "twice": valid.append_column("IS_FRAUD", valid["is_fraud"]),
        "too large+50%": valid.set_column(0, "transaction_key", overflow_keys),
        "wide": valid.set_column(0, "transaction_key", pa.array([5, 6], pa.uint64())),
    }
    source.mkdir()
    for name, table in files.items():
        pq.write_table(table, source / f"{name}.parquet")
    assert_rows(
        load_stage(spark, str(source), target),
        "transaction_key",
        [(1,), (2,), (5,), (6,)],
    )
    rejected = Warehouse(spark, target)["refused_files"].collect()
    assert {Path(file).stem: reason for file, reason in rejected} == {
        "short": "fact_transaction needs the columns date_key",
        "twice": "column names collide when case is ignored: is_fraud",
        "too large+50%": "a value does not fit",
    }


def test_files_are_grouped_by_schema_on_hadoop_only_filesystem(spark, source):
    stage(
        source,
        "fact_transaction",
        [fact_table(fact(1)), fact_table(fact(2)).select([0]), fact_table(fact(3))],
    )
    mount_key = "fs.viewfs.mounttable.stages.link./in"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, source.as_uri())
    groups = file_groups(spark, "viewfs://stages/in/fact_transaction")
    assert sorted([Path(file).stem for file in g.files] for g in groups) == [
        ["0", "2"],
        ["1"],
    ]
