"""Track a stream's processed transactions at a per-batch cost independent of history size."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.flags import isin_integers
from tallystar.functions.steps import HOURS_PER_DAY, hour_block
from tallystar.model import DayPartitionLayout
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Draft, Warehouse

BUCKETS = 256
KEY = "transaction_key"

_CELL_LAYOUT = DayPartitionLayout(f"floor(cell / {BUCKETS})", ("cell",))


def bucket(account_column: str) -> Column:
    return F.pmod(F.hash(account_column), F.lit(BUCKETS))


@dataclass(frozen=True)
class LedgerLog:
    """A log of processed transactions, deduplicated no matter how late duplicates arrive.

    A *cell* identifies one day and one hash bucket of the ``account`` column. The log is
    partitioned by day and sorted by cell, and each batch reads only the cells it needs.
    """

    warehouse: Warehouse
    name: str
    account: str

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's distinct transactions that are not yet logged, with their ``cell``.

        Duplicates within the batch are combined map-side, before the shuffle.
        """
        cell = self._cell(hour_block(F.col("step"), HOURS_PER_DAY))
        incoming_df = materialize(batch_df.distinct().withColumn("cell", cell))
        if self.name not in self.warehouse:
            return incoming_df
        history_df = self.during(
            incoming_df, F.col("step"), F.col("step"), like=incoming_df
        )
        duplicate_keys = history_df.select(KEY).join(
            incoming_df.select(KEY), KEY, "semi"
        )
        return materialize(incoming_df.join(duplicate_keys, KEY, "anti"))

    def during(
        self, df: DataFrame, start: Column, end: Column, like: DataFrame
    ) -> DataFrame:
        """Read the log cells covering each row's account from step ``start`` to step ``end``.

        Returns an empty DataFrame with the schema of ``like`` if the log does not exist yet.
        """
        if self.name not in self.warehouse:
            return like.limit(0)
        days = F.sequence(
            hour_block(start, HOURS_PER_DAY), hour_block(end, HOURS_PER_DAY)
        )
        cells_df = df.withColumn("_day", F.explode(days)).select(
            self._cell(F.col("_day"))
        )
        # Safe to collect: at most ``BUCKETS`` values per calendar day.
        return self._read(cell for (cell,) in cells_df.distinct().collect())

    def stage(self, new_df: DataFrame) -> Draft:
        return self.warehouse.stage_append(self.name, new_df, layout=_CELL_LAYOUT)

    def _cell(self, day: Column) -> Column:
        return day * BUCKETS + bucket(self.account)

    def _read(self, cells: Iterable[int]) -> DataFrame:
        cells = sorted(cells)
        files = self.warehouse.files(self.name).around(
            {cell // BUCKETS for cell in cells}
        )
        return files.read(self.warehouse.spark).where(isin_integers("cell", cells))
