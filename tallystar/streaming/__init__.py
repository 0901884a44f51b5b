"""Structured Streaming jobs that incrementally update tables as feed files arrive.

They take the same arguments as the batch jobs, plus ``StreamOptions``. Results match the equivalent
batch computation regardless of micro-batch boundaries, arrival order or restarts.
"""

from tallystar.streaming.alerts import stream_fraud_alerts, stream_transfer_cash_out
from tallystar.streaming.ingest import stream_ledger_ingest
from tallystar.streaming.monitor import stream_scorecard_monitor
from tallystar.streaming.sessions import stream_sender_sessions
from tallystar.streaming.totals import (
    stream_account_state,
    stream_daily_activity,
    stream_merchant_sliding_revenue,
)

__all__ = [
    "stream_account_state",
    "stream_daily_activity",
    "stream_fraud_alerts",
    "stream_ledger_ingest",
    "stream_merchant_sliding_revenue",
    "stream_scorecard_monitor",
    "stream_sender_sessions",
    "stream_transfer_cash_out",
]
