"""Collect a job's input and shuffle metrics from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


@contextmanager
def recorded_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for tasks run in the ``with`` block. The yielded list is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = folder / uuid.uuid4().hex
    log_dir.mkdir(parents=True)
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    tasks: list[Task] = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").open():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            if metrics := json.loads(line).get("Task Metrics"):
                input_metrics = metrics["Input Metrics"]
                shuffle_metrics = metrics["Shuffle Write Metrics"]
                shuffle_counts = (
                    shuffle_metrics["Shuffle Records Written"],
                    shuffle_metrics["Shuffle Bytes Written"],
                )
                tasks.append(Task(input_metrics["Records Read"], *shuffle_counts))
