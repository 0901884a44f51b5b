"""Lower-cost queries for very large datasets: sketches and a filtered similarity join."""

from tallystar.plans.estimates.similarity import approx_similar_merchants
from tallystar.plans.estimates.sketches import (
    approx_amount_percentiles,
    approx_daily_activity,
    approx_heavy_receivers,
    approx_rolling_senders,
)

__all__ = [
    "approx_amount_percentiles",
    "approx_daily_activity",
    "approx_heavy_receivers",
    "approx_rolling_senders",
    "approx_similar_merchants",
]
