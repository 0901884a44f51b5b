"""Streaming ingestion of the ledger feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import first_true_name
from tallystar.functions.steps import delivery_delay_hours, step_date
from tallystar.operators.ledger import with_type_check
from tallystar.session import run_concurrently
from tallystar.sources.warehouse import Draft, Warehouse, open_target
from tallystar.streaming.logs import KEY, LedgerLog
from tallystar.streaming.runner import StreamOptions, read_feed, run_stream

ACCEPTED = "ledger_accepted"
QUARANTINE = "ledger_quarantine"


def stream_ledger_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    late_hours: int = 24,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest each ledger transaction exactly once into a date-partitioned table or a quarantine.

    ``ledger_accepted`` and ``ledger_quarantine`` store full rows and are published atomically. The
    type mapping is reloaded for each batch. Returns the validation outcome of every transaction.
    """
    warehouse = open_target(spark, target)
    ledger = read_feed(spark, source, "ledger", options)
    log = LedgerLog(warehouse, "landed_keys", "orig_id")
    rejection_rules = {
        "UNMAPPED_TYPE": ~F.col("is_mapped"),
        "BAD_AMOUNT": F.col("amount").isNull() | (F.col("amount") < 0),
        "NO_RECEIVER": F.col("dest_id").isNull(),
    }
    derived_columns = {
        "outcome": first_true_name(rejection_rules, "ACCEPTED"),
        "calendar_date": step_date(),
        "is_late": delivery_delay_hours() >= late_hours,
    }

    def validate(df: DataFrame) -> DataFrame:
        checked = with_type_check(df, Warehouse(spark, source)["dim_transaction_type"])
        return checked.withColumns(derived_columns).drop("is_mapped")

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[Draft]:
        new_df = log.unseen(batch_df)
        is_valid = F.col("outcome") == "ACCEPTED"
        validated = validate(new_df.drop("cell"))
        writes = [
            partial(
                warehouse.stage_append,
                ACCEPTED,
                validated.where(is_valid),
                "calendar_date",
            ),
            partial(warehouse.stage_append, QUARANTINE, validated.where(~is_valid)),
            partial(log.stage, new_df.select(KEY, "cell")),
        ]
        return run_concurrently(spark, writes)

    run_stream("ledger_ingest", ledger, warehouse, process_batch, options)
    schema = validate(ledger).schema
    ingested = warehouse.get(ACCEPTED, schema).unionByName(
        warehouse.get(QUARANTINE, schema)
    )
    return ingested.select("transaction_key", *derived_columns, "amount", "memo")
