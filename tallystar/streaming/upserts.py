"""Merge-on-read streaming upserts, with write cost proportional to the changes.

Each micro-batch appends the new state of the keys it changed, with its ``batch_id`` and an
``is_deleted`` tombstone flag; readers take the latest row per key. The table is periodically
compacted to its current rows, which keeps reads fast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.sources.literals import empty_dataframe
from tallystar.sources.warehouse import Draft, Warehouse, cast_to_schema
from tallystar.streaming.runner import StreamOptions, run_stream

BATCHES_PER_COMPACTION = 16
UPSERT_KEY_METADATA = "is_upsert_key"

RowFilter = Callable[[DataFrame], DataFrame]


def current_rows(
    warehouse: Warehouse, name: str, row_filter: RowFilter | None = None
) -> DataFrame:
    """Return the rows of an upsert table as of its latest batch.

    ``row_filter`` runs before deduplication. If it drops a key's latest row, it must also drop
    that key's older rows.
    """
    rows = row_filter(warehouse[name]) if row_filter else warehouse[name]
    if len(warehouse.files(name).folders) > 1:
        rows = _get_latest_records(rows)
    return rows.where(~F.col("is_deleted")).drop("batch_id", "is_deleted")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    key = [field.name for field in rows.schema if UPSERT_KEY_METADATA in field.metadata]
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("batch_id")))
    return rows.withColumn("_age", row_num).where(F.col("_age") == 1).drop("_age")


@dataclass(frozen=True)
class UpsertTable:
    """Writer for an upsert table. Key columns are recorded in the schema metadata for readers."""

    warehouse: Warehouse
    name: str
    schema: StructType
    key: Sequence[str]

    def current(self, row_filter: RowFilter | None = None) -> DataFrame:
        if self.name not in self.warehouse:
            return empty_dataframe(self.warehouse.spark, self.schema)
        return current_rows(self.warehouse, self.name, row_filter)

    def stage(
        self, changed: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> Draft:
        """Stage a batch's ``changed`` rows, along with tombstones for its ``deleted`` keys."""
        rows = cast_to_schema(changed, self.schema).withColumn(
            "is_deleted", F.lit(False)
        )
        if deleted is not None:
            tombstones = deleted.withColumn("is_deleted", F.lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        for column in self.key:
            rows = rows.withMetadata(column, {UPSERT_KEY_METADATA: True})
        if (batch_id + 1) % BATCHES_PER_COMPACTION:
            return self.warehouse.stage_append(self.name, rows)
        all_versions = rows.unionByName(self.warehouse.get(self.name, rows.schema))
        return self.warehouse.stage(
            self.name, _get_latest_records(all_versions).where(~F.col("is_deleted"))
        )


def upsert_stream(
    name: str,
    aggregate: DataFrame,
    key: Sequence[str],
    warehouse: Warehouse,
    options: StreamOptions,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table ``name`` and return it."""
    table = UpsertTable(warehouse, name, aggregate.schema, key)

    def upsert_batch(changed: DataFrame, batch_id: int) -> list[Draft]:
        return [table.stage(changed, batch_id)]

    run_stream(name, aggregate, warehouse, upsert_batch, options, output_mode="update")
    return table.current()
