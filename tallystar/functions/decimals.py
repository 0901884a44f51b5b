"""Exact sums, quotients and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.model import MONEY, MONEY_TOTAL


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by ``where``, returning 0 if there are none."""
    values = _column(amount) if where is None else F.when(where, _column(amount))
    return F.zeroifnull(F.sum(values)).cast(MONEY_TOTAL)


def count_sum(count: Column | str, where: Column | None = None) -> Column:
    """Sum partial counts, optionally filtered by ``where``, returning 0 if there are none."""
    values = _column(count) if where is None else F.when(where, _column(count))
    return F.zeroifnull(F.sum(values))


def divide_and_round(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType
) -> Column:
    """Divide counts or monetary amounts exactly and round once, half away from zero.

    Spark's decimal division rounds to an inferred scale, and rounding again can put the last digit
    off by one. Truncating the quotient to whole half-units first avoids this double rounding.
    Returns null if the denominator is 0 or the quotient overflows ``result_type``.
    """
    scale_factor = 2 * 10**result_type.scale
    scaled = _column(numerator).cast(MONEY_TOTAL) * F.lit(Decimal(scale_factor))
    divisor = _column(denominator).cast(MONEY_TOTAL)
    half_units = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    # Decimal division is slow, so use it only for the few values whose cents overflow a bigint.
    numerator_cents, denominator_cents = (
        (_column(operand).cast(MONEY_TOTAL) * 100).try_cast("bigint")
        for operand in (numerator, denominator)
    )
    max_cents = (2**63 - 1) // scale_factor
    can_use_bigint = numerator_cents.between(-max_cents, max_cents) & (
        denominator_cents != 0
    )
    integer_quotient = F.call_function(
        "div", numerator_cents * scale_factor, denominator_cents
    )
    half_units = F.when(can_use_bigint, integer_quotient).otherwise(
        half_units.try_cast(DecimalType(30, 0))
    )
    return (half_units * F.lit(Decimal(1) / scale_factor)).try_cast(result_type)


def percent(
    part: Column | str,
    total: Column | str,
    result_type: DecimalType = DecimalType(5, 2),
) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``, or null if ``total`` is 0."""
    return divide_and_round(_column(part) * 100, total, result_type)


def high_precision_percent(part: Column | str, total: Column | str) -> Column:
    """Return a percentage with four decimal places, for rates far below one percent."""
    return percent(part, total, DecimalType(7, 4))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, for sketches that lose precision on decimals."""
    return (_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    return (_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for ratios of counts in the range 0 to 1.

    The key holds the first 36 digits of the quotient, enough to distinguish any two different
    fractions with denominators below 10^18. Doubles collide from denominators of about 10^8.
    """
    scale_factor = F.lit(Decimal(10**18))
    scaled = numerator.cast(DecimalType(18, 0)) * scale_factor
    divisor = denominator.cast(DecimalType(18, 0))
    return F.struct(
        F.call_function("div", scaled, divisor).alias("leading"),
        F.call_function("div", (scaled % divisor) * scale_factor, divisor).alias(
            "trailing"
        ),
    )
