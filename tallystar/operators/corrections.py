"""Process corrections to stored transactions. Corrections may be duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_net_changes(corrections: DataFrame) -> DataFrame:
    """Reduce each transaction's corrections to one net change, by event time, not arrival order.

    A transaction is voided only if its latest correction is a void. The amount and the fraud label
    each come from the latest amendment with a non-null value for that column.
    """
    change_kind = F.col("change_kind")

    def get_latest(column: str, condition: Column) -> Column:
        return F.max_by(
            column, F.when(condition, F.struct("corrected_ts", "correction_id"))
        )

    def get_amended_value(column: str) -> Column:
        return get_latest(
            column, (change_kind == "AMEND") & F.col(column).isNotNull()
        ).alias(column)

    return (
        corrections.where(change_kind.isin("AMEND", "VOID"))
        .drop("case_note")
        .distinct()
        .groupBy("transaction_key")
        .agg(
            (get_latest("change_kind", F.lit(True)) == "VOID").alias("is_void"),
            get_amended_value("new_amount"),
            get_amended_value("new_is_fraud"),
            F.count("*").alias("corrections"),
        )
    )
