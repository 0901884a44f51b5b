"""Registration of warehouse tables in the Spark catalog, so they can be queried by name in SQL."""

from __future__ import annotations

import re
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from tallystar.errors import SettingsError
from tallystar.model import TABLES, TableSpec
from tallystar.sources.paths import paths_to_glob

if TYPE_CHECKING:
    from tallystar.sources.warehouse import TableFiles, Warehouse

_VIEW_COMMENT = "Kept current by tallystar"


def check_database(spark: SparkSession, database: str) -> None:
    """Raise if the database name is not a plain identifier or its tables cannot be recreated."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise SettingsError(f"{database!r} is not a valid database name")
    if spark.catalog.databaseExists(database):
        for table in spark.catalog.listTables(database):
            is_replaceable = (
                table.tableType == "EXTERNAL" or table.description == _VIEW_COMMENT
            )
            if table.name in TABLES and not table.isTemporary and not is_replaceable:
                raise SettingsError(
                    f"{database}.{table.name} exists and is not an external table"
                )


def register_table(warehouse: Warehouse, spec: TableSpec) -> None:
    """Register the table's files in the warehouse's database, creating the database if missing.

    A table stored in one folder is registered as an external table with its column defaults. If
    appends and merges have spread it over several folders, it is registered as a view. Replacing
    either does not delete any data files.
    """
    spark = warehouse.spark
    files = warehouse.files(spec.name)
    database = f"`{warehouse.database}`"
    folder = _exclusive_folder(warehouse, spec.name)
    name = f"{database}.{spec.name}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote(str(warehouse.root))}"
    )
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type not in (None, "EXTERNAL", "VIEW"):
        raise SettingsError(f"{name} exists and is not an external table")
    if table_type == "EXTERNAL":
        columns = [
            tuple(row[:2]) for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
        ]
        if folder and columns == [
            (f.name, f.dataType.simpleString()) for f in files.schema
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(folder)}")
            return
        spark.sql(f"DROP TABLE {name}")
    if folder is None:
        pattern = paths_to_glob(files.folders).replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_quote(_VIEW_COMMENT)} "
            f"AS SELECT {', '.join(files.schema.names)} FROM parquet.`{pattern}`"
        )
        return
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_column_list(files, spec)}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {_quote(folder)}"
    )


def create_views(warehouse: Warehouse) -> None:
    """Create a temporary view of each star schema table's current data, however it was written."""
    for name in TABLES:
        if name in warehouse:
            warehouse[name].createOrReplaceTempView(name)


def _exclusive_folder(warehouse: Warehouse, name: str) -> str | None:
    """Return a folder that contains exactly the table's files, or None if there is none."""
    folders = warehouse.files(name).folders
    if len(folders) <= 1:
        return folders[0] if folders else f"{warehouse.root}/tables/{name}/empty"
    parent = folders[0].rpartition("/")[0]
    return (
        parent
        if set((warehouse.root / parent).matches("*=*")) == set(folders)
        else None
    )


def _column_list(files: TableFiles, spec: TableSpec) -> str:
    definitions = []
    for field in files.schema:
        default = spec.columns.get(field.name) == field.dataType and spec.default(
            field.name
        )
        suffix = f" DEFAULT {default}" if default else ""
        definitions.append(f"{field.name} {field.dataType.simpleString()}{suffix}")
    return ", ".join(definitions)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
