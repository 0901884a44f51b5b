"""Column expressions that classify accounts by id and activity."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ActivityBandThresholds:
    """Minimum transaction counts for the MEDIUM and HIGH activity bands."""

    medium_from: int = 10
    high_from: int = 30


def is_merchant(account_id_col: str) -> Column:
    return F.col(account_id_col).startswith("M")


def account_class(account_id_col: str) -> Column:
    return F.when(is_merchant(account_id_col), "MERCHANT").otherwise("CUSTOMER")


def activity_band(
    transaction_count: Column, thresholds: ActivityBandThresholds
) -> Column:
    return (
        F.when(transaction_count < thresholds.medium_from, "LOW")
        .when(transaction_count < thresholds.high_from, "MEDIUM")
        .otherwise("HIGH")
    )


def explode_transaction_sides(**columns: tuple[str, str]) -> Column:
    """Explode each transaction into a sender row and a receiver row in a single scan.

    Each keyword maps an output column to its (sender, receiver) source columns. ``is_receiver``
    distinguishes the two rows and sorts the sender first.
    """
    sides = [
        F.struct(
            F.lit(bool(side)).alias("is_receiver"),
            *(
                F.col(source_cols[side]).alias(name)
                for name, source_cols in columns.items()
            ),
        )
        for side in (0, 1)
    ]
    return F.inline(F.array(*sides))


def side_name() -> Column:
    """Return ORIG or DEST for a row produced by ``explode_transaction_sides``."""
    return F.when(F.col("is_receiver"), "DEST").otherwise("ORIG")
