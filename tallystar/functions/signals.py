"""The four risk signals of the fraud scorecard, packed into one bitmask per transaction."""

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.accounts import is_merchant
from tallystar.functions.flags import null_as_false, is_set, true_condition_names
from tallystar.functions.steps import step_hour


class Signal(NamedTuple):
    column: str
    reason: str
    bit: int


SIGNALS = (
    Signal("has_receiver_ledger_gap", "LEDGER_GAP", 8),
    Signal("has_account_emptied", "EMPTIED", 4),
    Signal("is_off_hours", "OFF_HOURS", 2),
    Signal("is_high_value", "HIGH_VALUE", 1),
)
SIGNAL_COLUMNS = tuple(signal.column for signal in SIGNALS)


@dataclass(frozen=True)
class SignalThresholds:
    """Minimum amount of a high-value transaction and exclusive end hour of the off-hours window."""

    high_value: Decimal = Decimal("150.00")
    off_hours_end: int = 6


def is_account_emptied() -> Column:
    """Return true if the transaction takes the sender's balance from positive to zero."""
    return null_as_false((F.col("orig_before") > 0) & (F.col("orig_after") == 0))


def signal_mask(thresholds: SignalThresholds = SignalThresholds()) -> Column:
    """Compute the signal bitmask for a ledger row. A signal whose inputs are null does not fire."""
    amount = F.col("amount")
    expected_delta = F.when(F.col("type_code") == "CASH_IN", -amount).otherwise(amount)
    # Merchants report no balances, so the ledger gap check applies only to customers.
    has_ledger_gap = ~is_merchant("dest_id") & (
        F.col("dest_after") - F.col("dest_before") != expected_delta
    )
    is_off_hours = step_hour() < thresholds.off_hours_end
    return _to_bitmask(
        [
            has_ledger_gap,
            is_account_emptied(),
            is_off_hours,
            amount >= thresholds.high_value,
        ]
    )


def stored_signal_mask() -> Column:
    """Compute the bitmask of a risk signal dimension row from its flags, regardless of its key."""
    return _to_bitmask([is_set(column) for column in SIGNAL_COLUMNS])


def has_signal(mask: Column, signal: Signal) -> Column:
    return mask.bitwiseAND(signal.bit) != 0


def signal_flags(mask: Column) -> list[Column]:
    return [has_signal(mask, signal).alias(signal.column) for signal in SIGNALS]


def reason_codes(mask: Column) -> Column:
    return true_condition_names(
        {signal.reason: has_signal(mask, signal) for signal in SIGNALS}
    )


def _to_bitmask(conditions: list[Column]) -> Column:
    bits = (
        F.when(cond, signal.bit).otherwise(0)
        for cond, signal in zip(conditions, SIGNALS)
    )
    return sum(bits, F.lit(0))
