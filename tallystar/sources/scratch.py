"""Intermediate results materialized on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.session import is_local, scoped_settings
from tallystar.sources.paths import StoragePath, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# With one open writer per output partition, a task does not need to sort its rows before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path under the session's shared checkpoint folder."""
    return f"{_shared_folder(spark).rstrip('/')}/tallystar/{unique_name()}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
    return sc.getCheckpointDir()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame stored in its own scratch folder, with metrics observed during the write."""

    rows: DataFrame
    row_count: int
    figures: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the scratch folder. Call this only once ``rows`` is no longer needed."""
        StoragePath(self.rows.sparkSession, self._folder).remove()


class ScratchScope:
    """Tracks the snapshots created inside a ``scratch_scope`` block."""

    def __init__(self, outer: "ScratchScope | None"):
        self._outer = outer
        self.taken: list[Snapshot] = []

    def keep(self, result: Snapshot) -> Snapshot:
        """Exclude a snapshot from this scope's cleanup and move it to the outer scope, if any."""
        self.taken = [snap for snap in self.taken if snap is not result]
        if self._outer is not None:
            self._outer.taken.append(result)
        return result


_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the snapshots created inside the block on exit.

    A job's result may still read them lazily, so it must be consumed inside the block.
    """
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for snap in scope.taken:
            snap.discard()


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``rows`` and truncate the lineage, aggregating ``metrics`` in the same pass.

    Parquet is used instead of ``checkpoint()`` because it is compressed, supports column pruning,
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = scratch_folder(spark)
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    observed = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_columns
    )
    observed.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    metric_values = observation.get
    materialized = spark.read.schema(rows.schema).parquet(folder)
    result = Snapshot(
        materialized, metric_values.pop("row_count"), metric_values, folder
    )
    if scope := _scope.get():
        scope.taken.append(result)
    return result


def partitioned_snapshot(
    rows: DataFrame, partition_column: str, **metrics: Column
) -> Snapshot:
    """Create a snapshot partitioned by ``partition_column``, which should have two or three values.

    Filters on that column skip the other partitions' files through partition pruning.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = scratch_folder(spark)
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    observed = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_columns
    )
    with scoped_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        observed.write.parquet(folder, partitionBy=partition_column)
    metric_values = observation.get
    materialized = spark.read.schema(rows.schema).parquet(folder)
    result = Snapshot(
        materialized, metric_values.pop("row_count"), metric_values, folder
    )
    if scope := _scope.get():
        scope.taken.append(result)
    return result


def replace_snapshot(
    old_snapshot: Snapshot | None, rows: DataFrame, **metrics: Column
) -> Snapshot:
    """Snapshot the next state of an iteration, then delete the snapshot it was computed from."""
    new_snapshot = snapshot(rows, **metrics)
    if old_snapshot is not None:
        old_snapshot.discard()
    return new_snapshot


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so they can be reused without recomputation."""
    return snapshot(rows).rows


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read snapshots that share a schema in a single scan."""
    first_df = snapshots[0].rows
    folders = [snap._folder for snap in snapshots]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*folders)
