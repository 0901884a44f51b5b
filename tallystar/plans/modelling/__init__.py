"""Build and maintain individual dimension, fact and summary tables."""

from tallystar.plans.modelling.accounts import (
    account_history_merge,
    account_history_repair,
    fact_account_rekey,
)
from tallystar.plans.modelling.dimensions import (
    account_profiles,
    calendar_extension,
    risk_signal_combinations,
    transaction_type_mapping,
)
from tallystar.plans.modelling.summaries import (
    daily_activity_refresh,
    daily_financial_activity,
    merchant_daily_revenue,
)
from tallystar.plans.modelling.transactions import (
    account_key_lookup,
    location_lookup,
    scored_transactions,
    transaction_fact_build,
)

__all__ = [
    "account_history_merge",
    "account_history_repair",
    "account_key_lookup",
    "account_profiles",
    "calendar_extension",
    "daily_activity_refresh",
    "daily_financial_activity",
    "fact_account_rekey",
    "location_lookup",
    "merchant_daily_revenue",
    "risk_signal_combinations",
    "scored_transactions",
    "transaction_fact_build",
    "transaction_type_mapping",
]
