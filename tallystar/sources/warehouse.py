"""A folder of Parquet tables updated with the write-audit-publish pattern.

Jobs write drafts to new folders under ``tables``, where they are invisible to readers. Any number
of drafts are then published by creating one small manifest under ``_commits`` that lists every
table's folders. Unlike Spark's overwrite mode, this is atomic: an interrupted run leaves either all
of the old tables or all of the new ones, and data files are never overwritten.

A folder without commits is read directly: table ``t`` resolves to ``t.parquet`` or ``t``.
"""

from __future__ import annotations

import copy
import json
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import lru_cache, partial, reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallystar.errors import PublishError, SettingsError
from tallystar.model import (
    BASE_TABLES,
    FACT_TRANSACTION,
    SIDE_TABLES,
    TABLES,
    DayPartitionLayout,
)
from tallystar.session import run_concurrently
from tallystar.sources.catalog import check_database, register_table
from tallystar.sources.literals import empty_dataframe
from tallystar.sources.paths import StoragePath, unique_name
from tallystar.sources.scratch import scratch_folder

# Number of its own commit files a writer retains, as concurrent readers may still be opening one.
RETAINED_COMMITS = 8
# Maximum folders per table, or per day partition, before the smallest are compacted.
MAX_FOLDERS = 32

# Uses partition-style naming so that Spark can prune the real partitions across multiple drafts.
_DRAFT_PREFIX = "/draft=d"
_DAY_PARTITION_COLUMN = "on_day"

# Progress markers for streaming and incremental jobs, keyed by a job-defined name.
Progress = dict[str, int | str | list[str]]


@dataclass(frozen=True)
class TableFiles:
    """A table's schema, data folders and partitioning."""

    schema: StructType
    folders: tuple[str, ...]
    partition_by: str | None = None
    layout: DayPartitionLayout | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            return empty_dataframe(spark, self.schema)
        if self.partition_by is None:
            return spark.read.schema(self.schema).parquet(*self.folders)
        scans = (
            spark.read.schema(self.schema).option("basePath", base).parquet(*folders)
            for base, folders in groupby(
                self.folders, lambda f: f.rpartition(_DRAFT_PREFIX)[0]
            )
        )
        return reduce(
            DataFrame.union, (scan.select(*self.schema.names) for scan in scans)
        )

    def around(self, days: Container[int]) -> TableFiles:
        """Prune to the partitions for ``days``, plus any folders not partitioned by day."""
        selected = (
            f
            for f in self.folders
            if (day := _parse_partition_day(f)) is None or day in days
        )
        return replace(self, folders=tuple(selected))


@dataclass(frozen=True)
class Draft:
    """An unpublished write: the new ``rows`` and the state of the ``table`` once published."""

    name: str
    table: TableFiles
    figures: dict[str, Any]
    _read: Callable[[], DataFrame]

    @property
    def rows(self) -> DataFrame:
        return self._read()

    @property
    def is_empty(self) -> bool:
        return self.figures["rows"] == 0

    def hiding(self, *columns: str) -> Draft:
        """Drop audit columns from the published schema, keeping them in the files and ``rows``."""
        fields = [field for field in self.table.schema if field.name not in columns]
        return replace(self, table=replace(self.table, schema=StructType(fields)))


class Warehouse:
    """The tables under a root folder, as of its latest commit. Assumes a single writer at a time.

    If ``database`` is set, every publish also syncs the star schema tables to that database.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.version = 0
        self.progress: Progress = {}
        self.database: str | None = None
        self._tables: dict[str, TableFiles] = {}
        self._registered: dict[str, TableFiles] = {}
        self._own_drafts: list[str] = []
        self._own_commits: list[StoragePath] = []
        latest_commit = self.root.last_match("_commits/*.json")
        if latest_commit is not None:
            self._restore(json.loads(latest_commit.read_text()))
        if database is not None:
            check_database(spark, database)
            self.database = database

    def __contains__(self, name: str) -> bool:
        return self.is_published(name) or self.plain_path(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        return self.files(name).read(self.spark)

    def get(self, name: str, schema: StructType) -> DataFrame:
        """Return the table, or an empty DataFrame with ``schema`` if it does not exist yet."""
        return self[name] if name in self else empty_dataframe(self.spark, schema)

    def is_published(self, name: str) -> bool:
        return name in self._tables

    def files(self, name: str) -> TableFiles:
        if self.is_published(name):
            return self._tables[name]
        path = self.plain_path(name)
        if path is None:
            raise SettingsError(f"{self.root} holds no table {name}")
        if path.is_file():
            schema = _file_schema(self.spark, str(path), (path.modified(), path.size()))
        else:
            schema = self.spark.read.parquet(str(path)).schema
        return TableFiles(schema, (str(path),))

    def plain_path(self, name: str) -> StoragePath | None:
        """Return the file or folder of a table written outside the commit protocol, if any."""
        for path in (self.root / f"{name}.parquet", self.root / name):
            if path.exists():
                return path
        return None

    def stage(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        layout: DayPartitionLayout | None = None,
        disjoint: bool = True,
        **metrics: Column,
    ) -> Draft:
        """Stage ``rows`` as a full table overwrite, partitioned by day if its model specifies it.

        With ``disjoint``, the sorted files of a large day partition cover non-overlapping ranges,
        which evaluates ``rows`` twice. Appends and merges defer this to the next compaction.

        The aggregates in ``metrics`` are observed during the write and need no extra pass.
        """
        folder = self._new_folder(name)
        layout = layout or _model_layout(name)
        if layout is not None:
            sorted_df = (
                _range_partition_by_day(rows, layout)
                if disjoint
                else _rebalance_by_day(rows, layout)
            )
            stats = write_parquet(sorted_df, folder, _DAY_PARTITION_COLUMN, **metrics)
            day_folders = tuple(
                (self.root / folder).matches(f"{_DAY_PARTITION_COLUMN}=*")
            )
            return self._draft(
                name, TableFiles(rows.schema, day_folders, layout=layout), stats
            )
        if partition_by is None:
            stats = write_parquet(rows, folder, **metrics)
        else:
            rebalanced_df = rows.hint("rebalance", partition_by)
            stats = write_parquet(rebalanced_df, folder, partition_by, **metrics)
        return self._draft(
            name, TableFiles(rows.schema, (folder,), partition_by), stats
        )

    def stage_split(
        self, name: str, rows: DataFrame, keep: Column, rejected_name: str
    ) -> tuple[Draft, Draft]:
        """Stage rows matching ``keep`` as ``name``, the rest as ``rejected_name``, in one pass."""
        folder = self._new_folder(name)
        layout = _model_layout(name)
        flagged, levels = rows.withColumn("_kept", keep.eqNullSafe(True)), ["_kept"]
        if layout is not None:
            flagged, levels = _range_partition_by_day(flagged, layout, "_kept"), [
                "_kept",
                _DAY_PARTITION_COLUMN,
            ]
        counts = write_parquet(flagged, folder, *levels, kept=F.count_if("_kept"))

        def to_draft(table: str, value: str, count: int) -> Draft:
            folders = (self.root / folder).matches(
                f"_kept={value}" + "/*=*" * (len(levels) - 1)
            )
            files = TableFiles(rows.schema, tuple(folders), layout=layout)
            return self._draft(table, files, {"rows": count})

        n_rejected = counts["rows"] - counts["kept"]
        return to_draft(name, "true", counts["kept"]), to_draft(
            rejected_name, "false", n_rejected
        )

    def stage_all(
        self, tables: Mapping[str, DataFrame], disjoint: bool = True
    ) -> list[Draft]:
        """Stage several independent tables concurrently."""
        writes = (
            partial(self.stage, *table, disjoint=disjoint) for table in tables.items()
        )
        return run_concurrently(self.spark, writes)

    def stage_append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        layout: DayPartitionLayout | None = None,
    ) -> Draft:
        """Stage ``rows`` as an append to a table, preserving its existing schema."""
        if name not in self:
            return self.stage(name, rows, partition_by, layout)
        existing = self.files(name)
        casts = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in existing.schema
        }
        rows = rows.withColumns(casts)
        draft = self.stage(
            name, rows, existing.partition_by, existing.layout, disjoint=False
        )
        new_folders = () if draft.is_empty else draft.table.folders
        return replace(
            draft, table=replace(existing, folders=existing.folders + new_folders)
        )

    def stage_instead(
        self, name: str, old_files: TableFiles, rows: DataFrame, disjoint: bool = False
    ) -> Draft:
        """Stage a partial overwrite that replaces only ``old_files`` with ``rows``."""
        draft = self.stage(
            name, rows, old_files.partition_by, old_files.layout, disjoint
        )
        replaced = set(old_files.folders)
        retained = tuple(
            folder for folder in self.files(name).folders if folder not in replaced
        )
        return replace(
            draft, table=replace(old_files, folders=retained + draft.table.folders)
        )

    def preview(self, *drafts: Draft) -> Warehouse:
        """Return an uncommitted snapshot with ``drafts``, for audits and downstream tables."""
        snapshot = copy.copy(self)
        snapshot._tables = self._tables | {draft.name: draft.table for draft in drafts}
        return snapshot

    def publish(self, *drafts: Draft, progress: Progress | None = None) -> None:
        """Atomically commit the drafts together with the job's progress."""
        self._commit({draft.name: draft.table for draft in drafts}, progress or {})

    def publish_afresh(self, *drafts: Draft) -> None:
        """Publish a full refresh of the star schema, dropping side tables tied to the old facts."""
        self._tables = {
            name: self._tables[name] for name in self._tables.keys() - SIDE_TABLES
        }
        self.publish(*drafts)

    def adopt(self, other: Warehouse, names: Iterable[str]) -> None:
        """Shallow-clone missing tables from ``other`` by referencing its files."""
        missing = {
            name: other.files(name)
            for name in names
            if name not in self and name in other
        }
        if missing:
            self._commit(missing, {})

    def compact(self, *names: str) -> None:
        """Compact tables fragmented by appends, which also restores their clustering."""
        rewrites = (
            partial(self._stage_again, name, self.files(name).folders) for name in names
        )
        self.publish(*run_concurrently(self.spark, rewrites))

    def gather_small_folders(self, name: str) -> None:
        """Compact small folders to limit a table's folder count without rewriting large ones."""
        by_day = defaultdict(list)
        for folder in self.files(name).folders:
            by_day[_parse_partition_day(folder)].append(folder)
        small_folders = []
        for folders in (
            folders for folders in by_day.values() if len(folders) > MAX_FOLDERS
        ):
            folders.sort(key=lambda folder: (self.root / folder).size(), reverse=True)
            small_folders += folders[MAX_FOLDERS // 2 :]
        if small_folders:
            self.publish(self._stage_again(name, small_folders))

    def unused_folders(self) -> list[str]:
        """Return the folders no longer referenced by the latest commit or the database."""
        self._register_changes()
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        ancestors = {
            folder.rsplit("/", depth)[0] for folder in referenced for depth in (1, 2)
        }

        def find_unused(folders: Iterable[str]) -> Iterator[str]:
            for folder in set(folders) - referenced:
                children = (
                    (self.root / folder).matches("*=*") if folder in ancestors else None
                )
                yield from [folder] if children is None else find_unused(children)

        return sorted(find_unused(self.root.matches(f"tables/*{_DRAFT_PREFIX}*")))

    def free_own_unused_folders(self) -> None:
        """Delete the unreferenced folders written by this instance."""
        own_prefixes = tuple(f"{draft}/" for draft in self._own_drafts)
        for folder in self.unused_folders():
            if f"{folder}/".startswith(own_prefixes):
                (self.root / folder).remove()

    def _new_folder(self, name: str) -> str:
        folder = f"{self.root}/tables/{name}{_DRAFT_PREFIX}{unique_name()}"
        self._own_drafts.append(folder)
        return folder

    def _draft(self, name: str, files: TableFiles, stats: dict[str, Any]) -> Draft:
        return Draft(name, files, stats, partial(files.read, self.spark))

    def _stage_again(self, name: str, folders: Sequence[str]) -> Draft:
        old_files = replace(self.files(name), folders=tuple(folders))
        return self.stage_instead(
            name, old_files, old_files.read(self.spark), disjoint=True
        )

    def _commit(self, changes: dict[str, TableFiles], progress: Progress) -> None:
        prefix = f"{self.root}/"
        commit = {
            "version": self.version + 1,
            "progress": self.progress | progress,
            # Keyed by location so that a copied folder does not take over the original's database.
            "databases": {prefix: self.database} if self.database else {},
            "tables": {
                name: {
                    "schema": table.schema.jsonValue(),
                    "folders": [
                        folder.removeprefix(prefix) for folder in table.folders
                    ],
                    "partition_by": table.partition_by,
                    "layout": table.layout and astuple(table.layout),
                }
                for name, table in (self._tables | changes).items()
            },
        }
        commit_path = self.root / f"_commits/{commit['version']:012d}.json"
        if str(self.root.last_match("_commits/*.json") or "") >= str(commit_path):
            raise PublishError(f"another writer has changed {self.root}")
        commit_path.create_text(json.dumps(commit))
        self._restore(commit)
        self._own_commits.append(commit_path)
        if len(self._own_commits) > RETAINED_COMMITS:
            self._own_commits.pop(0).remove()
        self._register_changes()

    def _restore(self, commit: dict) -> None:
        prefix = f"{self.root}/"
        self.version, self.progress = commit["version"], commit["progress"]
        self.database = commit.get("databases", {}).get(prefix)
        self._tables = {
            name: TableFiles(
                StructType.fromJson(table["schema"]),
                tuple(
                    folder if ":/" in folder else prefix + folder
                    for folder in table["folders"]
                ),
                table["partition_by"],
                table.get("layout")
                and DayPartitionLayout(table["layout"][0], tuple(table["layout"][1])),
            )
            for name, table in commit["tables"].items()
        }

    def _register_changes(self) -> None:
        """Register changed star schema tables in the catalog.

        The first call registers all of them, in case a previous run failed after committing.
        """
        for name, files in self._tables.items():
            if self.database and name in TABLES and self._registered.get(name) != files:
                register_table(self, TABLES[name])
                self._registered[name] = files


def open_target(
    spark: SparkSession, target: str | None, database: str | None = None
) -> Warehouse:
    """Open a job's output warehouse. Without a target, use scratch space for a dry run."""
    return Warehouse(
        spark, scratch_folder(spark) if target is None else target, database
    )


def open_working_copy(source: Warehouse, target: str | None) -> Warehouse:
    """Open the target for updating existing tables, shallow-cloning missing ones from ``source``.

    Summary and side tables depend on the fact table, so they are only cloned together with it.
    """
    warehouse = open_target(source.spark, target)
    has_facts = FACT_TRANSACTION.name in warehouse
    base = [spec.name for spec in BASE_TABLES]
    warehouse.adopt(source, base if has_facts else [*TABLES, *SIDE_TABLES])
    return warehouse


def open_for_rewrite(source: Warehouse, target: str | None, name: str) -> Warehouse:
    """Open the target for rewriting a source table, rejecting one that has a different version."""
    warehouse = open_target(source.spark, target)
    exists_elsewhere = name in warehouse and str(warehouse.root) != str(source.root)
    if exists_elsewhere and warehouse.files(name).folders != source.files(name).folders:
        raise SettingsError(
            f"{warehouse.root} has its own {name}, which this job would replace"
        )
    return warehouse


def write_parquet(
    rows: DataFrame, folder: str, *partition_by: str, **metrics: Column
) -> dict[str, Any]:
    """Write ZSTD-compressed Parquet to a new folder and return the row count and ``metrics``."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    observed = rows.observe(observation, F.count("*").alias("rows"), *metric_columns)
    writer = observed.write
    if _DAY_PARTITION_COLUMN in partition_by:
        # Amounts rarely repeat within a day, so dictionary encoding costs time and saves no space.
        amounts = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, DecimalType)
        )
        writer = writer.options(
            **{f"parquet.enable.dictionary#{name}": False for name in amounts}
        )
    writer.parquet(folder, partitionBy=list(partition_by) or None, compression="zstd")
    return observation.get


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _model_layout(table: str) -> DayPartitionLayout | None:
    return TABLES[table].layout if table in TABLES else None


def _parse_partition_day(folder: str) -> int | None:
    name, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if name == _DAY_PARTITION_COLUMN else None


def _range_partition_by_day(
    rows: DataFrame, layout: DayPartitionLayout, *leading_columns: str
) -> DataFrame:
    """Range-partition and sort rows so that range scans can skip files using Parquet statistics.

    The input partition ID is the last range column, which prevents skew from many identical rows.
    """
    sort_columns = [*leading_columns, _DAY_PARTITION_COLUMN, *layout.order]
    return (
        rows.withColumns(
            {
                _DAY_PARTITION_COLUMN: F.expr(layout.day),
                "_input": F.spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_columns, "_input")
        .drop("_input")
        .sortWithinPartitions(*sort_columns)
    )


def _rebalance_by_day(rows: DataFrame, layout: DayPartitionLayout) -> DataFrame:
    """Rebalance by day and sort within partitions. AQE splits a large day into several tasks."""
    rebalanced_df = rows.withColumn(_DAY_PARTITION_COLUMN, F.expr(layout.day)).hint(
        "rebalance", _DAY_PARTITION_COLUMN
    )
    return rebalanced_df.sortWithinPartitions(_DAY_PARTITION_COLUMN, *layout.order)


@lru_cache(maxsize=256)
def _file_schema(
    spark: SparkSession, path: str, revision: tuple[int, int]
) -> StructType:
    """Return a file's schema, cached per ``revision`` because inference runs a Spark job."""
    return spark.read.parquet(path).schema
