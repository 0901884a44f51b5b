"""Full refresh of the typed warehouse from staged Parquet."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.functions.decimals import count_sum
from tallystar.functions.flags import count_true
from tallystar.model import BASE_TABLES, FLAG, TABLES, TableSpec
from tallystar.operators.conform import conform_all
from tallystar.sources.literals import empty_dataframe
from tallystar.sources.paths import unique_name
from tallystar.sources.staging import staged_parts
from tallystar.sources.warehouse import Draft, Warehouse, open_target


def stage_full_refresh(
    staged: Mapping[str, Sequence[DataFrame]],
    warehouse: Warehouse,
    load_ts: datetime | None = None,
    disjoint: bool = True,
) -> list[Draft]:
    """Conform each table's parts to its schema and stage it. Columns are resolved before any write."""
    conformed = {
        name: conform_all(parts, TABLES[name], load_ts)
        for name, parts in staged.items()
    }
    return warehouse.stage_all(conformed, disjoint)


def open_named_target(
    spark: SparkSession, source: str, target: str | None, database: str | None
) -> Warehouse:
    """Open a target warehouse with a catalog database.

    ``target`` and ``database`` are required, unless both are omitted for a trial run, which uses a
    generated database name.
    """
    if target is None and database is None:
        return open_target(spark, None, f"tallystar_trial_{unique_name()}")
    settings = {"source": source, "target": target, "database": database}
    if missing := [name for name, value in settings.items() if not value]:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
    return open_target(spark, target, database)


def warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    database: str | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Overwrite the typed warehouse with the tables staged in ``source``, matching columns by name.

    Columns are resolved per file, and summaries that are not staged are left empty. The tables are
    stored in ``target`` and registered in the catalog under ``database``, where later jobs keep
    them up to date. All tables are replaced atomically. Nulls, duplicates and constraint violations
    are loaded as is, to be checked by the quality gates. Returns the row, true flag and null counts
    of each loaded table.
    """
    warehouse = open_named_target(spark, source, target, database)
    staging = Warehouse(spark, source)
    if missing := [spec.name for spec in BASE_TABLES if spec.name not in staging]:
        raise SettingsError(
            f"{staging.root} lacks the staged tables {', '.join(missing)}"
        )
    staged = {name: staged_parts(staging, name) for name in TABLES if name in staging}
    empty_tables = {
        name: [empty_dataframe(spark, spec.schema)] for name, spec in TABLES.items()
    }
    warehouse.publish_afresh(
        *stage_full_refresh(empty_tables | staged, warehouse, load_ts)
    )
    counts = (
        _load_counts(warehouse[name], spec)
        for name, spec in TABLES.items()
        if name in staged
    )
    return reduce(DataFrame.union, counts)


def _load_counts(table: DataFrame, spec: TableSpec) -> DataFrame:
    return table.agg(
        F.lit(spec.name).alias("table_name"),
        F.count("*").alias("rows_loaded"),
        count_sum(count_true(map(F.col, spec.columns_of(FLAG)))).alias("true_flags"),
        count_sum(count_true(map(F.isnull, spec.columns))).alias("null_cells"),
    )
