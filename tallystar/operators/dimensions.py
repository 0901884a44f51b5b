"""Build the rows of the five dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import steps
from tallystar.functions.accounts import (
    ActivityBandThresholds,
    account_class,
    activity_band,
    explode_transaction_sides,
)
from tallystar.functions.signals import (
    SIGNALS,
    reason_codes,
    signal_flags,
    stored_signal_mask,
)
from tallystar.model import MONEY, OPEN_END_DATE, UNKNOWN_LOCATION
from tallystar.operators.ordering import running_totals
from tallystar.sources.literals import literal_rows

# English labels are hardcoded so they do not depend on the cluster locale.
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_PARTS = ["NIGHT", "MORNING", "AFTERNOON", "EVENING"]

# Risk tiers indexed by signal count (0 to 4).
RISK_TIERS = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]
POINTS_PER_SIGNAL = 25

# Upper bound for new account keys, so existing keys near the bigint limit do not exhaust the range.
ACCOUNT_KEY_CEILING = 2**62


def _label_at(labels: Sequence[str], index: Column) -> Column:
    return F.lit(list(labels))[index]


def ledger_days(ledger: DataFrame) -> DataFrame:
    """Return every ``calendar_date`` from the ledger's minimum step to its maximum step."""
    step_range = ledger.agg(F.min("step").alias("first"), F.max("step").alias("last"))
    start_date = steps.step_date("first")
    end_date = steps.step_date("last")
    offsets = F.explode(F.sequence(F.lit(0), F.datediff(end_date, start_date)))
    return step_range.withColumn("offset", offsets).select(
        F.date_add(start_date, "offset").alias("calendar_date")
    )


def calendar_hours(dates: DataFrame) -> DataFrame:
    """Build the 24 hourly date dimension rows for each ``calendar_date``."""
    day = F.col("calendar_date")
    hour = F.col("hour_of_day")
    is_weekend = steps.day_of_week(day) >= 6
    hours = F.explode(F.sequence(F.lit(0), F.lit(steps.HOURS_PER_DAY - 1)))
    return dates.withColumn("hour_of_day", hours).select(
        steps.date_key(day, hour).alias("date_key"),
        steps.to_step(day, hour).cast("int").alias("step_number"),
        steps.hour_start_timestamp(day, hour).alias("calendar_datetime"),
        day,
        hour,
        F.dayofmonth(day).alias("day_of_month"),
        (F.datediff(day, F.lit(steps.EPOCH)) + 1).alias("simulation_day"),
        steps.day_of_week(day).alias("day_of_week"),
        _label_at(DAY_NAMES, F.weekday(day)).alias("day_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month_number"),
        _label_at(MONTH_NAMES, F.month(day) - 1).alias("month_name"),
        F.quarter(day).alias("quarter_number"),
        F.year(day).alias("year_number"),
        is_weekend.alias("is_weekend"),
        (~is_weekend & hour.between(9, 16)).alias("is_business_hour"),
        _label_at(DAY_PARTS, F.floor(hour / 6)).alias("day_part"),
        F.lit(True).alias("is_simulated_calendar"),
    )


def risk_signals(spark: SparkSession) -> DataFrame:
    """Build one row per combination of risk signals, keyed by its bitmask."""
    mask = F.col("id")
    signal_count = F.bit_count(mask)
    return spark.range(2 ** len(SIGNALS), numPartitions=1).select(
        mask.alias("risk_signal_key"),
        *signal_flags(mask),
        signal_count.alias("signal_count"),
        reason_codes(mask).alias("reason_code_list"),
        (signal_count * POINTS_PER_SIGNAL).alias("risk_score"),
        _label_at(RISK_TIERS, signal_count).alias("risk_tier"),
    )


def missing_risk_signals(dim_risk_signal: DataFrame) -> DataFrame:
    """Return signal combinations missing from the dimension, with keys above its maximum key."""
    existing_masks = dim_risk_signal.select(
        stored_signal_mask().alias("risk_signal_key")
    )
    key_offset = dim_risk_signal.agg(
        F.zeroifnull(F.max("risk_signal_key") + 1)
    ).scalar()
    return (
        risk_signals(dim_risk_signal.sparkSession)
        .join(existing_masks, "risk_signal_key", "left_anti")
        .withColumn("risk_signal_key", F.col("risk_signal_key") + key_offset)
    )


def missing_unknown_location(dim_location: DataFrame) -> DataFrame:
    """Return the unknown member row, or an empty DataFrame if the dimension already has it."""
    unknown_member = literal_rows(
        dim_location.sparkSession,
        [(UNKNOWN_LOCATION, True)],
        "location_key bigint, is_unknown_member boolean",
    )
    return unknown_member.join(
        dim_location.select("location_key"), "location_key", "left_anti"
    )


def account_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate each account's activity as both sender and receiver.

    ``transactions`` must be deduplicated. A self-transfer counts as both sent and received.
    """
    sides = transactions.select(
        "step", "amount", explode_transaction_sides(account_id=("orig_id", "dest_id"))
    )
    return sides.groupBy("account_id").agg(
        F.min("step").alias("first_seen_step"),
        F.max("step").alias("last_seen_step"),
        F.count("*").alias("total_txn_count"),
        F.sum("amount").alias("total_txn_amount"),
        F.count_if(~F.col("is_receiver")).alias("sent_txn_count"),
        F.count_if("is_receiver").alias("received_txn_count"),
    )


def build_initial_account_versions(
    totals: DataFrame,
    thresholds: ActivityBandThresholds,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Build each account's initial open version from ``account_totals``, without a surrogate key.

    Accounts in ``existing`` are excluded first, so their totals cannot overflow the cast.
    """
    if existing is not None:
        # Avoid an anti-join: Spark would push it below the aggregation, where hot keys cause skew.
        totals = totals.join(
            existing.select("account_id", F.lit(1).alias("n")), "account_id", "left"
        )
        totals = totals.where(F.isnull("n")).drop("n")
    return totals.withColumns(
        {
            "total_txn_amount": F.col("total_txn_amount").cast(MONEY),
            "account_class": account_class("account_id"),
            "activity_band": activity_band(F.col("total_txn_count"), thresholds),
            "effective_from_date": steps.step_date("first_seen_step"),
            "effective_to_date": F.lit(OPEN_END_DATE),
            "is_current_row": F.lit(True),
        }
    )


def with_new_account_keys(
    versions: DataFrame, order: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Assign sequential surrogate keys in ``order``, continuing after the keys in ``existing``.

    Sequential keys are deterministic and cannot collide, whereas 64-bit hashes start to collide at
    a few billion versions.
    """
    key = F.col("account_key")
    numbered = running_totals(
        versions.drop("account_key"), order, {"account_key": F.lit(1)}
    )
    numbered = numbered.drop("account_key_overall")
    if existing is None:
        return numbered
    existing_in_range = existing.where(key.between(0, ACCOUNT_KEY_CEILING))
    next_key = key + existing_in_range.agg(F.zeroifnull(F.max(key))).scalar()
    overflow_error = F.raise_error(
        "no free account keys are left above the stored ones"
    )
    return numbered.withColumn(
        "account_key",
        F.when(next_key <= ACCOUNT_KEY_CEILING, next_key).otherwise(overflow_error),
    )
