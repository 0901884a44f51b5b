"""Read incoming files as a stream and publish each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.session import is_local, scoped_settings
from tallystar.sources.feeds import FEED_SCHEMAS
from tallystar.sources.paths import paths_to_glob
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.warehouse import Draft, Warehouse

BYTES_PER_CORE = 128 * 2**20

# RocksDB keeps state on executor disks and checkpoints a changelog, so memory does not limit it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], Sequence[Draft]]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and micro-batch size options for a streaming job.

    Without an ``interval`` (e.g. "1 minute"), the job processes the available data and stops; the
    next run resumes from there. Batch size is ``files_per_batch`` files, or 128 MB per core.

    Options never affect results: late rows are always included and duplicates always dropped.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def read_feed(
    spark: SparkSession, source: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read a feed's Parquet files as a stream, using its declared schema.

    A published table is read using the schema and folders committed when the stream starts.
    """
    warehouse = Warehouse(spark, source)
    if warehouse.is_published(name):
        files = warehouse.files(name)
        schema = files.schema
        locations = files.folders or [f"{warehouse.root}/tables/{name}/empty"]
    elif path := warehouse.plain_path(name):
        schema = FEED_SCHEMAS[name]
        locations = [str(path)]
    else:
        raise SettingsError(f"{warehouse.root} holds no feed {name}")
    # By default, Spark ignores incoming files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if options.files_per_batch:
        reader.option("maxFilesPerTrigger", options.files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    if len(locations) > 1 or (warehouse.root / locations[0]).is_folder():
        return reader.parquet(paths_to_glob(locations))
    # File streams accept only directories and globs, so wrap a single file name in a glob.
    folder, _, file_name = locations[0].rpartition("/")
    return reader.parquet(f"{folder}/{{{file_name}}}")


def require_append_only(source: Warehouse, name: str, target: Warehouse) -> None:
    """Raise if a published table was rewritten since the last run, as its rows would be reread."""
    if source.is_published(name):
        progress_key = f"folders_of_{name}"
        folders = list(source.files(name).folders)
        if not set(target.progress.get(progress_key, [])) <= set(folders):
            raise SettingsError(
                f"{name} was rewritten since the last run; use a new target"
            )
        target.publish(progress={progress_key: folders})


def deduplicate_transactions(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate a ledger stream for aggregation, keeping the transaction key and ``columns``.

    Streaming ``dropDuplicates`` has no map-side combine. To avoid skew on heavily duplicated keys,
    rows are first deduplicated by key and input partition, across all tasks, and then by key alone.
    """
    key = "transaction_key"
    salted_df = ledger.select(key, *columns, F.spark_partition_id().alias("_input"))
    return (
        salted_df.dropDuplicates([key, "_input"]).drop("_input").dropDuplicates([key])
    )


def run_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its ID to ``process_batch`` and publish the returned drafts.

    The batch ID is committed with the drafts for exactly-once output. When Spark replays a batch
    after a restart, it is skipped if already published and reprocessed otherwise.
    """
    spark = warehouse.spark
    checkpoint = warehouse.root / f"_checkpoints/{name}"
    if name in warehouse.progress and not checkpoint.exists():
        raise SettingsError(
            f"{checkpoint} is gone, so {name} cannot resume; use a new target"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.progress.get(name, -1):
            # Stateful operators must still process the rows to rebuild their state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Structured Streaming disables AQE, but the batch's joins need it to handle skew.
        aqe_scope = scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_scope, scratch_scope():
            drafts = process_batch(batch_df, batch_id)
            warehouse.publish(*drafts, progress={name: batch_id})
        for draft in drafts:
            warehouse.gather_small_folders(draft.name)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with scoped_settings(spark, STATE_SETTINGS | _state_sizing(spark)):
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .foreachBatch(publish_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_sizing(spark: SparkSession) -> dict[str, str]:
    """Cap local-mode shuffle partitions at the core count, as state partitions never coalesce."""
    setting = "spark.sql.shuffle.partitions"
    if not is_local(spark):
        return {}
    return {
        setting: str(
            min(int(spark.conf.get(setting)), spark.sparkContext.defaultParallelism)
        )
    }
