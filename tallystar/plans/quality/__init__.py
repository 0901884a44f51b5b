"""Data quality gates, audits and profiling."""

from tallystar.plans.quality.audits import (
    account_totals_reconciliation,
    balance_continuity_breaks,
    derived_measure_audit,
    orphan_key_audit,
)
from tallystar.plans.quality.constraints import (
    account_history_check,
    fact_deduplication,
    fact_quarantine,
    quality_report,
)
from tallystar.plans.quality.coverage import daily_restatement, report_coverage
from tallystar.plans.quality.profiles import (
    fact_column_profile,
    fact_daily_checksums,
    feed_lateness_report,
)
from tallystar.plans.quality.reconciliation import (
    ledger_fact_reconciliation,
    load_column_diff,
)
from tallystar.plans.quality.repair import warehouse_repair

__all__ = [
    "account_history_check",
    "account_totals_reconciliation",
    "balance_continuity_breaks",
    "daily_restatement",
    "derived_measure_audit",
    "fact_column_profile",
    "fact_daily_checksums",
    "fact_deduplication",
    "fact_quarantine",
    "feed_lateness_report",
    "ledger_fact_reconciliation",
    "load_column_diff",
    "orphan_key_audit",
    "quality_report",
    "report_coverage",
    "warehouse_repair",
]
