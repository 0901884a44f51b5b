"""Trailing-window account activity, with exact distinct counterparty counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.decimals import money_sum
from tallystar.model import MONEY_TOTAL


def aggregate_contacts(
    transactions: DataFrame, account_col: str, counterparty_col: str
) -> DataFrame:
    """Aggregate by account, counterparty and step, and add each pair's ``previous_step``."""
    pair_window = Window.partitionBy(account_col, counterparty_col).orderBy("step")
    return (
        transactions.groupBy(account_col, counterparty_col, "step")
        .agg(F.count("*").alias("transactions"), money_sum("amount").alias("amount"))
        .withColumn("previous_step", F.lag("step").over(pair_window))
    )


def trailing_activity(
    contacts: DataFrame, account_col: str, hours: int, include_current: bool
) -> DataFrame:
    """Compute each account's activity over the last ``hours`` steps, at each of its active steps.

    The window ends at the current step if ``include_current`` is set, otherwise one step earlier.
    The measures are ``transactions``, ``amount``, ``partners`` (distinct counterparties) and the
    account's ``previous_step``.

    The distinct count is computed without collecting sets. Each row of ``contacts`` adds one, and
    a repeat of the same pair within the window subtracts one until the earlier contact expires.
    Both terms are sums, so even the busiest account is reduced to one row per hour before
    windowing.
    """
    step = F.col("step").cast("bigint")
    prev_step = F.col("previous_step").cast("bigint")
    is_repeat = (step - prev_step < hours).eqNullSafe(True)
    contact = F.struct(step.alias("at"), F.lit(True).alias("is_contact"))
    expiry = F.struct((prev_step + hours).alias("at"), F.lit(False).alias("is_contact"))
    events = F.when(is_repeat, F.array(contact, expiry)).otherwise(F.array(contact))

    is_contact = F.col("is_contact")
    hourly_totals = (
        contacts.select(
            account_col,
            "transactions",
            "amount",
            is_repeat.alias("is_repeat"),
            F.inline(events),
        )
        .groupBy(account_col, "at")
        .agg(
            F.sum(F.when(is_contact, F.col("transactions"))).alias("transactions"),
            F.sum(F.when(is_contact, F.col("amount"))).alias("amount"),
            F.count_if(is_contact).alias("contacts"),
            F.sum(
                F.when(is_contact, F.col("is_repeat").cast("int")).otherwise(-1)
            ).alias("excess"),
        )
    )

    frame_end = 0 if include_current else -1
    account_window = Window.partitionBy(account_col).orderBy("at")
    trailing_window = account_window.rangeBetween(frame_end - hours + 1, frame_end)
    running_window = account_window.rangeBetween(Window.unboundedPreceding, frame_end)
    preceding_window = account_window.rangeBetween(Window.unboundedPreceding, -1)
    is_active = F.col("contacts") > 0
    distinct_count = F.sum("contacts").over(trailing_window) - F.sum("excess").over(
        running_window
    )
    return (
        hourly_totals.withColumns(
            {
                "transactions": F.zeroifnull(
                    F.sum("transactions").over(trailing_window)
                ),
                "amount": F.zeroifnull(F.sum("amount").over(trailing_window)).cast(
                    MONEY_TOTAL
                ),
                "partners": F.zeroifnull(distinct_count),
                "previous_step": F.max(F.when(is_active, F.col("at"))).over(
                    preceding_window
                ),
            }
        )
        .where(is_active)
        .withColumn("step", F.col("at").cast("int"))
        .drop("at", "contacts", "excess")
    )
