from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar import model
from tallystar.errors import DataQualityError, SchemaError, SettingsError
from tallystar.jobs import JOBS
from tallystar.operators.conform import conform_to_schema, conform_all
from tallystar.plans import migration
from tallystar.plans.migration import load
from tallystar.plans.migration.migrate import REPORTS, compare_table
from tallystar.plans.quality import fact_column_profile
from tallystar.session import scoped_settings
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_matches_sql, assert_rows, bag


def test_export_round_trips_and_overwrites_previous_export(spark, awkward, target):
    def read_exported_tables() -> dict:
        return {name: bag(pq.read_table(f"{target}/{name}")) for name in model.TABLES}

    migration.warehouse_export(spark, awkward, target)
    first_run = read_exported_tables()
    manifest = migration.warehouse_export(spark, awkward, target).collect()
    assert read_exported_tables() == first_run
    for spec in model.BASE_TABLES:
        source_table = pq.read_table(f"{awkward}/{spec.name}.parquet")
        assert first_run[spec.name] == bag(source_table)
        assert (
            pq.read_table(f"{target}/{spec.name}").schema.types
            == source_table.schema.types
        )
    for name, row_count, size_mb in manifest:
        files = list(Path(target, name).glob("*.parquet"))
        assert row_count == first_run[name].total()
        assert size_mb == sum(file.stat().st_size for file in files) / 1e6
        assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_export_raises_when_target_is_source(spark, awkward):
    with pytest.raises(SettingsError):
        migration.warehouse_export(spark, awkward, f"{awkward}/")


def test_conform_resolves_columns_by_name_and_fills_missing_columns(spark):
    staged_df = spark.sql("SELECT 'x' AS extra, NULL AS CITY_NAME, 7 AS Location_Key")
    df = conform_to_schema(staged_df, model.DIM_LOCATION, datetime(2024, 3, 10, 2, 30))
    assert df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in model.DIM_LOCATION.schema
    ]
    assert df.collect() == [
        (7, None, None, None, None, False, datetime(2024, 3, 10, 2, 30))
    ]


def test_conform_does_not_replace_explicit_null_with_default(spark):
    staged_df = spark.sql(
        "VALUES (1, NULL), (2, -1), (3, 0) AS t(location_key, is_unknown_member)"
    )
    df = conform_to_schema(staged_df, model.DIM_LOCATION)
    assert_rows(
        df, "location_key is_unknown_member", [(1, None), (2, True), (3, False)]
    )


@pytest.mark.parametrize(
    "columns", ["'x' AS city_name", "1 AS location_key, 2 AS LOCATION_KEY"]
)
def test_conform_raises_on_missing_or_ambiguous_columns(spark, columns):
    with pytest.raises(SchemaError, match="location_key"):
        conform_to_schema(spark.sql(f"SELECT {columns}"), model.DIM_LOCATION)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("key", ["9223372036854775808", "1.5", "'seven'"])
def test_conform_raises_on_lossy_or_invalid_cast(spark, ansi, key):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="dim_location.location_key does not fit"):
            conform_to_schema(
                spark.sql(f"SELECT {key} AS location_key"), model.DIM_LOCATION
            ).collect()


def test_load_validates_settings_before_writing(spark, awkward, target):
    with pytest.raises(SettingsError, match="missing settings: database"):
        migration.warehouse_load(spark, awkward, target)
    with pytest.raises(SettingsError, match="not a valid database name"):
        migration.warehouse_load(spark, awkward, target, database="a; DROP TABLE b")
    with pytest.raises(SettingsError, match="lacks the staged tables dim_date"):
        migration.warehouse_load(spark, f"{awkward}/nothing", target, database="unused")
    assert not Path(target).exists() and not spark.catalog.databaseExists("unused")


def test_load_replaces_catalog_tables_atomically(spark, source, target):
    def load_facts(facts: pa.Table):
        folder = tables.write_tables(source, fact_transaction=facts)
        return migration.warehouse_load(spark, folder, target, database="payments")

    def read_catalog_facts():
        df = spark.table("payments.fact_transaction")
        return df.select("transaction_key", "location_key", "is_fraud")

    load_facts(tables.arrow_table("fact_transaction", [tables.fact(1)]))
    facts = tables.arrow_table("fact_transaction", [tables.fact(2, is_fraud=-1)] * 2)
    drifted = facts.drop_columns("location_key")
    load_facts(drifted.rename_columns([name.upper() for name in drifted.column_names]))
    assert read_catalog_facts().collect() == [(2, -1, True)] * 2
    assert {table.name for table in spark.catalog.listTables("payments")} >= set(
        model.TABLES
    )

    with pytest.raises(Exception, match="transaction_key does not fit"):
        load_facts(
            facts.set_column(0, "transaction_key", pa.array([5, 2**63], pa.uint64()))
        )
    assert read_catalog_facts().collect() == [(2, -1, True)] * 2
    assert Warehouse(spark, target)["fact_transaction"].count() == 2

    spark.sql("INSERT INTO payments.dim_location (location_key) VALUES (99)")
    (location,) = (
        spark.table("payments.dim_location").where("location_key = 99").collect()
    )
    assert location.is_unknown_member is False and location.dw_load_ts is not None


def test_interrupted_migration_succeeds_on_retry(
    spark, sample, target, stop_at_publish
):
    with stop_at_publish():
        migration.warehouse_migration(spark, sample, target)
    assert "fact_transaction" not in Warehouse(spark, target)

    result_df = migration.warehouse_migration(spark, sample, target)
    assert_matches_sql(result_df, migration.warehouse_migration, sample)
    warehouse = Warehouse(spark, target)
    for name in REPORTS:
        assert_matches_sql(warehouse[name], JOBS[name.removeprefix("report_")], sample)
    summary_jobs = zip(
        model.SUMMARY_TABLES, ("daily_financial_activity", "merchant_daily_revenue")
    )
    for spec, job_name in summary_jobs:
        assert_matches_sql(warehouse[spec.name], JOBS[job_name], sample)
    assert bag(fact_column_profile(spark, target)) == bag(
        fact_column_profile(spark, sample)
    )


def test_failed_reconciliation_blocks_publish(spark, source, target, monkeypatch):
    folder = tables.write_tables(source, fact_transaction=[tables.fact(1)] * 2)
    monkeypatch.setattr(
        load, "conform_all", lambda *args: conform_all(*args).distinct()
    )
    with pytest.raises(DataQualityError, match="fact_transaction"):
        migration.warehouse_migration(spark, folder, target)
    assert "dim_date" not in Warehouse(spark, target)


def test_compare_table_counts_duplicates_and_changed_values(spark, source):
    facts = [tables.fact(1)] * 3 + [
        tables.fact(2, amount=None),
        tables.fact(3, is_fraud=2),
    ]
    warehouse = Warehouse(spark, tables.write_tables(source, fact_transaction=facts))
    spec = model.FACT_TRANSACTION
    corrupted_df = (
        conform_to_schema(warehouse[spec.name], spec)
        .distinct()
        .fillna(0, ["transaction_amount"])
    )
    comparison_df = compare_table(warehouse[spec.name], corrupted_df, spec)
    assert comparison_df.collect() == [(spec.name, 5, 3, 3, 20, 4)]


def test_clustered_files_have_balanced_disjoint_ranges_despite_skew(
    spark, sample, target
):
    df = Warehouse(spark, sample)["fact_transaction"]
    duplicates_df = df.limit(1).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(6000)))
    )
    df.union(duplicates_df.drop("n")).repartition(16).write.parquet(
        f"{target}/in/fact_transaction"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        migration.clustered_date_scan(spark, f"{target}/in", target)

    clustered_df = Warehouse(spark, target)["fact_transaction"]
    assert bag(clustered_df) == bag(
        Warehouse(spark, f"{target}/in")["fact_transaction"]
    )
    keys_per_file = sorted(
        pq.ParquetFile(urlparse(file).path).read()["date_key"].to_pylist()
        for file in clustered_df.inputFiles()
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev[-1] <= curr[0] for prev, curr in zip(keys_per_file, keys_per_file[1:])
    )
    assert max(map(len, keys_per_file)) < clustered_df.count() / 5
