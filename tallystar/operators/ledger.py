"""Filter, deduplicate and validate ledger transactions, which are delivered at least once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.accounts import is_merchant
from tallystar.functions.flags import any_of, first_true_name
from tallystar.sources.feeds import TRANSACTION_FIELDS

REQUIRED_FIELDS = [name for name in TRANSACTION_FIELDS if name != "location_id"]


def deduplicate_transactions(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per transaction, with its key and ``columns``.

    Duplicate deliveries are identical in every column, so they can be dropped after the projection.
    Only the required columns are shuffled, and duplicates are combined map-side.
    """
    return ledger.select("transaction_key", *columns).distinct()


def filter_money_movements(ledger: DataFrame, *type_codes: str) -> DataFrame:
    """Return rows with a known receiver and a non-negative amount, optionally filtered by type.

    Sender and step are never null. The explicit checks stop a downstream join from pushing that
    filter into only one branch of the plan, which would prevent scan and shuffle reuse.
    """
    is_complete = F.isnotnull("orig_id") & F.isnotnull("step") & F.isnotnull("dest_id")
    movements = ledger.where(is_complete & (F.col("amount") >= 0))
    return (
        movements.where(F.col("type_code").isin(*type_codes))
        if type_codes
        else movements
    )


def filter_transfers(ledger: DataFrame) -> DataFrame:
    """Return transfers between different accounts, which form the edges of the transfer graph."""
    return filter_money_movements(ledger, "TRANSFER").where(
        F.col("orig_id") != F.col("dest_id")
    )


def filter_merchant_payments(ledger: DataFrame) -> DataFrame:
    """Return payments to merchants, with ``dest_id`` renamed to ``merchant_id``."""
    payments = filter_money_movements(ledger, "PAYMENT").where(is_merchant("dest_id"))
    return payments.withColumnRenamed("dest_id", "merchant_id")


def with_type_check(ledger: DataFrame, dim_type: DataFrame) -> DataFrame:
    """Add ``is_mapped``, which is true if ``type_code`` has an exact match in ``dim_type``."""
    mapped_types = dim_type.select(
        "type_code", F.lit(True).alias("is_mapped")
    ).distinct()
    return ledger.join(mapped_types, "type_code", "left").select(
        *ledger.columns, F.col("is_mapped").isNotNull().alias("is_mapped")
    )


def validate_transactions(ledger: DataFrame, dim_type: DataFrame) -> DataFrame:
    """Deduplicate transactions and set ``reject_reason`` on those that cannot be loaded as facts.

    Facts have no ``memo`` column, so it is kept only for rejected rows to reduce shuffle size.
    """
    reject_reason = first_true_name(
        {
            "UNMAPPED_TYPE": ~F.col("is_mapped"),
            "NEGATIVE_AMOUNT": F.col("amount") < 0,
            "NULL_REQUIRED": any_of(F.col(name).isNull() for name in REQUIRED_FIELDS),
        }
    )
    return (
        with_type_check(ledger, dim_type)
        .withColumn("reject_reason", reject_reason)
        .withColumn("memo", F.when(F.col("reject_reason").isNotNull(), F.col("memo")))
        .drop("is_mapped")
        .distinct()
    )
