"""Export the warehouse as plain Parquet folders that any engine can load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.model import (
    BASE_TABLES,
    FACT_TRANSACTION,
    LOAD_TIME,
    SUMMARY_TABLES,
    TABLES,
    TableSpec,
)
from tallystar.operators.conform import load_time
from tallystar.operators.summaries import summary_table
from tallystar.session import run_concurrently
from tallystar.sources.literals import literal_rows
from tallystar.sources.paths import StoragePath, unique_name
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse, open_target, write_parquet


def warehouse_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all eight tables as ZSTD Parquet to ``target/<table>`` and return row counts and sizes.

    The six base tables are exported unchanged and the two summaries are built from them. Nothing is
    moved into place until all eight are written; any previous export is then archived under
    ``_superseded``. The summaries use the fact table's latest load timestamp, so re-exporting the
    same source produces identical rows.
    """
    source_tables = Warehouse(spark, source)
    output = open_target(spark, target)
    if output.version or str(output.root) == str(source_tables.root):
        raise SettingsError(
            f"{output.root} holds a warehouse; export to a folder of its own"
        )
    run_id = unique_name()
    pending_dir = output.root / f"_pending-{run_id}"

    def copy_table(spec: TableSpec) -> dict:
        metrics = {"newest_load": F.max(LOAD_TIME)} if spec is FACT_TRANSACTION else {}
        return write_parquet(
            source_tables[spec.name], str(pending_dir / spec.name), **metrics
        )

    def build_summary(spec: TableSpec) -> DataFrame:
        return materialize(summary_table(source_tables, spec))

    def write_summary(spec: TableSpec) -> dict:
        latest_load_ts = load_time(results[FACT_TRANSACTION.name]["newest_load"])
        summary = results[spec.name].withColumn(LOAD_TIME, latest_load_ts)
        return write_parquet(summary, str(pending_dir / spec.name))

    # The fact copy computes the latest load timestamp, so the small summaries are written after it.
    tasks = (
        partial(copy_table if spec in BASE_TABLES else build_summary, spec)
        for spec in TABLES.values()
    )
    results = dict(zip(TABLES, run_concurrently(spark, tasks)))
    write_metrics = [results[spec.name] for spec in BASE_TABLES]
    write_metrics += run_concurrently(
        spark, (partial(write_summary, spec) for spec in SUMMARY_TABLES)
    )
    manifest = [
        (n, metrics["rows"], _folder_size_mb(pending_dir / n))
        for n, metrics in zip(TABLES, write_metrics)
    ]
    for name in TABLES:
        table_dir = output.root / name
        if table_dir.exists():
            table_dir.move_to(output.root / f"_superseded/{run_id}/{name}")
        (pending_dir / name).move_to(table_dir)
    pending_dir.remove()
    return literal_rows(
        spark, manifest, "table_name string, row_count bigint, size_mb double"
    )


def _folder_size_mb(folder: StoragePath) -> float:
    marker = folder / "_SUCCESS"
    return (folder.size() - (marker.size() if marker.exists() else 0)) / 1e6
