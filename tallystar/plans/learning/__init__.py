"""Machine learning jobs: fraud classification, anomaly detection, segmentation and forecasting."""

from tallystar.plans.learning.anomalies import transaction_anomaly_scores
from tallystar.plans.learning.classifier import fraud_classifier
from tallystar.plans.learning.forecast import merchant_revenue_forecast
from tallystar.plans.learning.segments import account_segments
from tallystar.plans.learning.weights import scorecard_weight_fit

__all__ = [
    "account_segments",
    "fraud_classifier",
    "merchant_revenue_forecast",
    "scorecard_weight_fit",
    "transaction_anomaly_scores",
]
