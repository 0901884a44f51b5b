"""Core warehouse reports, plus merchant and customer reports."""

from tallystar.plans.reports.core import (
    band_fraud_exposure,
    fraud_scorecard,
    merchant_revenue_trend,
    top_value_days,
)
from tallystar.plans.reports.customers import (
    activity_band_transitions,
    average_daily_balances,
    payer_cohort_retention,
)
from tallystar.plans.reports.merchants import (
    merchant_revenue_concentration,
    merchant_rolling_revenue,
    top_merchants_by_month,
)

__all__ = [
    "activity_band_transitions",
    "average_daily_balances",
    "band_fraud_exposure",
    "fraud_scorecard",
    "merchant_revenue_concentration",
    "merchant_revenue_trend",
    "merchant_rolling_revenue",
    "payer_cohort_retention",
    "top_merchants_by_month",
    "top_value_days",
]
