"""Materialize and clean up the intermediate results of multi-step operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from tallystar.session import scoped_settings
from tallystar.sources.scratch import Snapshot, snapshot


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its upstream shuffle files.

    If left to garbage collection, shuffle files would accumulate and fill the executors' disks.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return scoped_settings(spark, {setting: "true"})


def materialize_step(df: DataFrame, **metrics: Column) -> Snapshot:
    """Write a step's result to shared storage so that it survives executor loss."""
    with shuffle_cleanup_scope(df.sparkSession):
        return snapshot(df, **metrics)


def discard(*steps: Snapshot) -> None:
    for step in steps:
        step.discard()
