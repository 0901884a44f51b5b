"""End-to-end warehouse update cycle, from the initial load to the reports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import count_sum, money_sum
from tallystar.model import BASE_TABLES, MONEY_TOTAL, SUMMARY_TABLES, TableSpec
from tallystar.operators.summaries import stage_summaries
from tallystar.plans.loading.backfill import upsert_staged
from tallystar.plans.loading.corrections import merge_corrections
from tallystar.plans.loading.incremental import append_ledger
from tallystar.plans.migration.load import open_named_target, stage_full_refresh
from tallystar.plans.migration.migrate import REPORTS
from tallystar.session import scoped_settings
from tallystar.sources.literals import literal_rows
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.staging import staged_parts
from tallystar.sources.warehouse import Warehouse

CONTROL_TOTALS_SCHEMA = (
    "stage string, fact_rows bigint, total_amount decimal(28,2), fraud_count bigint, "
    "summary_amount decimal(28,2), summary_frauds bigint"
)
# Each query in a cycle runs once, so shuffle files can be removed without waiting for GC.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def warehouse_update_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Run the full load, ledger increment, backfill, corrections, reports and compaction.

    Each stage publishes the fact table with its summaries and refreshes the tables in ``database``.
    The load is a full refresh, so an interrupted cycle can safely be rerun. At the end, the cycle
    deletes the folders that it both wrote and superseded. Returns the control totals queried from
    the catalog tables after each stage.
    """
    warehouse = open_named_target(spark, source, target, database)
    source_tables = Warehouse(spark, source)
    stages = {
        "LOAD": partial(_load, source_tables, warehouse),
        "INCREMENT": partial(
            append_ledger, source_tables["ledger"], warehouse, fill_calendar=False
        ),
        "BACKFILL": partial(
            upsert_staged, staged_parts(source_tables, "staged_facts"), warehouse
        ),
        "CORRECT": partial(
            merge_corrections, source_tables["fact_corrections"], warehouse
        ),
    }
    control_totals = []
    with scoped_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        for name, run_stage in stages.items():
            with scratch_scope():
                run_stage()
            control_totals.append((name, *_control_totals(spark, warehouse.database)))

        reports = {name: report(warehouse) for name, report in REPORTS.items()}
        warehouse.publish(*warehouse.stage_all(reports))
        # Summary refreshes overwrite whole days, so summary tables never need compaction.
        warehouse.compact(
            *(spec.name for spec in BASE_TABLES if _needs_compaction(warehouse, spec))
        )
    warehouse.free_own_unused_folders()
    return literal_rows(spark, control_totals, CONTROL_TOTALS_SCHEMA)


def _load(stored: Warehouse, warehouse: Warehouse) -> None:
    staged = {spec.name: staged_parts(stored, spec.name) for spec in BASE_TABLES}
    # The final compaction range-partitions the fact table, so skip the range sampling here.
    drafts = stage_full_refresh(staged, warehouse, disjoint=False)
    specs = list(map(_with_wide_totals, SUMMARY_TABLES))
    warehouse.publish_afresh(
        *drafts, *stage_summaries(warehouse.preview(*drafts), specs=specs)
    )


def _needs_compaction(warehouse: Warehouse, spec: TableSpec) -> bool:
    """Return whether the table is partitioned by day or spans multiple folders.

    Files of a day-partitioned table may have overlapping ranges even within a single folder.
    """
    return spec.layout is not None or len(warehouse.files(spec.name).folders) > 1


def _with_wide_totals(spec: TableSpec) -> TableSpec:
    """Widen the total columns so that large but valid backfill amounts cannot overflow them."""
    total_columns = spec.attributes.keys() & {
        "total_amount",
        "fraud_amount",
        "gross_revenue",
    }
    return replace(
        spec,
        attributes={**spec.attributes, **dict.fromkeys(total_columns, MONEY_TOTAL)},
    )


def _control_totals(spark: SparkSession, database: str) -> tuple:
    facts = spark.table(f"`{database}`.fact_transaction")
    summary = spark.table(f"`{database}`.fact_daily_financial_activity")
    return (
        *facts.agg(
            F.count("*"), money_sum("transaction_amount"), F.count_if("is_fraud")
        ).first(),
        *summary.agg(money_sum("total_amount"), count_sum("fraud_count")).first(),
    )
