"""Ledger time conversions. A step is one hour, and step 1 starts at midnight on ``EPOCH``.

Only date and integer arithmetic is used, so results are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(2024, 1, 1)
HOURS_PER_DAY = 24


def hour_block(step: Column, block_hours: int) -> Column:
    """Return the number of complete ``block_hours`` intervals between the epoch and the step."""
    return F.floor((step.cast("bigint") - 1) / block_hours)


def step_date(step_col: str = "step") -> Column:
    return F.date_add(
        F.lit(EPOCH), hour_block(F.col(step_col), HOURS_PER_DAY).cast("int")
    )


def step_hour(step_col: str = "step") -> Column:
    return F.pmod(F.col(step_col).cast("bigint") - 1, F.lit(HOURS_PER_DAY)).cast("int")


def hour_start_timestamp(day: Column, hour: Column) -> Column:
    """Return the start of ``hour`` on ``day`` as a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


def to_step(day: Column, hour: Column) -> Column:
    return F.datediff(day, F.lit(EPOCH)).cast("bigint") * HOURS_PER_DAY + hour + 1


def date_key(day: Column, hour: Column) -> Column:
    """Encode the date and hour as a yyyyMMddHH integer key."""
    year = F.year(day).cast("bigint")
    return year * 1_000_000 + F.month(day) * 10_000 + F.dayofmonth(day) * 100 + hour


def day_of_week(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def delivery_delay_hours() -> Column:
    """Return the hours from the start of a ledger row's step to its arrival, rounded down."""
    received_ts = F.col("received_ts")
    return to_step(received_ts.cast("date"), F.hour(received_ts)) - F.col("step")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
