"""Transaction features for the ML models. To avoid leakage, none uses labels or future steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.flags import count_true
from tallystar.functions.signals import SIGNALS, has_signal
from tallystar.functions.steps import step_hour
from tallystar.model import UNKNOWN_LOCATION
from tallystar.operators.behaviour import with_sender_history

TYPE_CODES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Minimum number of prior transactions needed to establish a sender's baseline.
MIN_HISTORY = 3


def _bucketize(value: Column, *boundaries: float) -> Column:
    return count_true(value >= boundary for boundary in boundaries)


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. Each has at most eight levels, numbered from 0."""
    amount = F.col("amount").cast("double")
    inflow = F.col("recent_inflow")
    has_baseline = F.col("sent_before") >= MIN_HISTORY
    ratio_to_baseline = F.when(
        has_baseline, F.exp(F.log1p(amount) - F.col("usual_size"))
    )
    balance_share = F.try_divide(amount, F.col("orig_before").cast("double"))
    is_rare_location = F.col("sent_here_before") * 5 < F.col("sent_before")
    return {
        "TYPE": F.array_position(F.lit(TYPE_CODES), F.col("type_code")),
        **{signal.reason: has_signal(F.col("signals"), signal) for signal in SIGNALS},
        "HOUR": F.floor(step_hour() / 3),
        "AMOUNT": _bucketize(amount, 50, 100, 200, 400, 1_000, 10_000, 100_000),
        "AMOUNT_FOR_SENDER": _bucketize(ratio_to_baseline, 2, 5, 12),
        "WHOLE_TENS": amount % 10 == 0,
        "BALANCE_SHARE": _bucketize(balance_share, 0.3, 0.7, 1),
        "UNFAMILIAR_PLACE": has_baseline
        & (F.col("place") != UNKNOWN_LOCATION)
        & is_rare_location,
        # 1 if the sender had an inflow in the past day, 2 if this transaction forwards most of it.
        "PASS_THROUGH": count_true(
            [inflow > 0, (inflow > 0) & amount.between(0.8 * inflow, inflow)]
        ),
        "PACE": _bucketize(F.col("sent_recently"), 1, 5),
    }


def extract_transaction_features(
    ledger: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the key, step, label, ``signal_count`` and requested features per money movement."""
    feature_columns = _feature_columns()
    return with_sender_history(ledger).select(
        "transaction_key",
        "step",
        "is_fraud",
        F.bit_count("signals").alias("signal_count"),
        *(feature_columns[name].cast("int").alias(name) for name in feature_names),
    )
