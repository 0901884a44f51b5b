"""Fraud analysis: the scorecard, exposure and suspicious patterns."""

from tallystar.plans.fraud.exposure import (
    amount_drift,
    band_fraud_exposure_as_of,
    fraud_time_heatmap,
    location_fraud_rollup,
)
from tallystar.plans.fraud.patterns import (
    compromised_merchants,
    double_charges,
    fan_in_alerts,
    sender_velocity,
    structuring_alerts,
)
from tallystar.plans.fraud.scorecard import (
    daily_review_queue,
    fraud_rule_mining,
    high_value_threshold_curve,
    scorecard_threshold_sweep,
    signal_effectiveness,
)

__all__ = [
    "amount_drift",
    "band_fraud_exposure_as_of",
    "compromised_merchants",
    "daily_review_queue",
    "double_charges",
    "fan_in_alerts",
    "fraud_rule_mining",
    "fraud_time_heatmap",
    "high_value_threshold_curve",
    "location_fraud_rollup",
    "scorecard_threshold_sweep",
    "sender_velocity",
    "signal_effectiveness",
    "structuring_alerts",
]
