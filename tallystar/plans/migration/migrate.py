"""End-to-end migration: export, load, reconciliation and reports."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import DataQualityError
from tallystar.functions.decimals import count_sum
from tallystar.model import (
    BASE_TABLES,
    FACT_TRANSACTION,
    FLAG,
    MONEY,
    MONEY_TOTAL,
    TableSpec,
)
from tallystar.operators import reports
from tallystar.operators.gates import validate_new_rows
from tallystar.plans.migration.export import warehouse_export
from tallystar.plans.migration.load import stage_full_refresh
from tallystar.session import run_concurrently
from tallystar.sources.warehouse import Draft, Warehouse, open_target

CONTROL_COLUMNS = {
    "fact_transaction": "transaction_amount",
    "dim_account": "total_txn_amount",
}


def _scorecard(tables: Warehouse) -> DataFrame:
    facts = _with_boolean_flags(tables["fact_transaction"], FACT_TRANSACTION)
    return reports.compare_models(facts, tables["dim_risk_signal"])


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "report_fraud_scorecard": _scorecard,
    "report_top_value_days": partial(reports.top_days, from_summary=True),
    "report_merchant_revenue_trend": partial(reports.revenue_trend, from_summary=True),
    "report_band_fraud_exposure": reports.band_exposure,
}


def warehouse_migration(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    database: str | None = None,
    gates: bool = False,
) -> DataFrame:
    """Export the warehouse, load it into typed tables and reconcile them against the source.

    The loaded tables are compared with the source row by row, and the fraud scorecard is run on
    both sides. If they match, the tables are published with the four reports and the comparison,
    which is also returned. Otherwise ``DataQualityError`` is raised and the target tables are
    unchanged. With ``gates``, the same happens if a row violates a key, not-null or check
    constraint. Every step overwrites its output, so an interrupted migration can safely be rerun.
    """
    original = Warehouse(spark, source)
    warehouse = open_target(spark, target, database)
    export_path = str(warehouse.root / "_export")
    manifest = warehouse_export(spark, source, export_path).collect()

    # Each exported folder comes from a single write, so its files share a schema.
    exported = Warehouse(spark, export_path)
    drafts = stage_full_refresh(
        {name: [exported[name]] for name, *_ in manifest}, warehouse
    )
    if gates:
        validate_new_rows(drafts)
    loaded = warehouse.preview(*drafts)
    tasks = [
        partial(_stage_comparison, original, loaded),
        _scorecard(original).collect,
        partial(
            warehouse.stage_all,
            {name: report(loaded) for name, report in REPORTS.items()},
        ),
    ]
    comparison, expected_scorecard, report_drafts = run_concurrently(spark, tasks)

    mismatched_tables = [
        row.table_name for row in comparison.rows.collect() if row.differing_rows
    ]
    if mismatched_tables:
        raise DataQualityError(
            f"the migration changed rows of {', '.join(sorted(mismatched_tables))}"
        )
    scorecard = warehouse.preview(*report_drafts)["report_fraud_scorecard"]
    if set(scorecard.collect()) != set(expected_scorecard):
        raise DataQualityError("the fraud scorecard differs between source and target")

    warehouse.publish_afresh(*drafts, *report_drafts, comparison)
    return comparison.rows


def compare_table(original: DataFrame, loaded: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of control totals, including the count of unmatched rows on either side.

    Rows are counted by key and SHA-256 row hash, which accounts for duplicates and nulls and keeps
    the shuffled rows small regardless of table width.
    """
    combined = (
        _with_boolean_flags(original, spec)
        .select(*spec.columns, F.lit(False).alias("is_target"))
        .union(loaded.select(*spec.columns, F.lit(True)))
    )
    source_count = F.col("in_source")
    target_count = F.col("in_target")
    control_column = (
        F.col(CONTROL_COLUMNS[spec.name])
        if spec.name in CONTROL_COLUMNS
        else F.lit(None)
    )
    row_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in spec.columns))
    )
    return (
        combined.groupBy(
            spec.key[0],
            control_column.cast(MONEY).alias("control"),
            F.unhex(F.sha2(row_json, 256)),
        )
        .agg(
            F.count_if(~F.col("is_target")).alias("in_source"),
            F.count_if("is_target").alias("in_target"),
        )
        .agg(
            F.lit(spec.name).alias("table_name"),
            count_sum(source_count).alias("source_rows"),
            count_sum(target_count).alias("target_rows"),
            F.count_distinct(F.when(target_count > 0, F.col(spec.key[0]))).alias(
                "distinct_keys"
            ),
            F.sum(F.when(target_count > 0, F.col("control") * target_count))
            .cast(MONEY_TOTAL)
            .alias("control_total"),
            count_sum(F.abs(source_count - target_count)).alias("differing_rows"),
        )
    )


def _stage_comparison(original: Warehouse, loaded: Warehouse) -> Draft:
    comparisons = (
        compare_table(original[spec.name], loaded[spec.name], spec)
        for spec in BASE_TABLES
    )
    return loaded.stage("migration_comparison", reduce(DataFrame.union, comparisons))


def _with_boolean_flags(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast flags to boolean independently of the loader, so the comparison can catch loader bugs."""
    return df.withColumns(
        {n: F.col(n).cast("double") != 0 for n in spec.columns_of(FLAG)}
    )
