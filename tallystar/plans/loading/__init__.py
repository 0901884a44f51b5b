"""Jobs that load raw feeds, backfills and corrections into the warehouse."""

from tallystar.plans.loading.backfill import (
    load_by_name,
    staged_fact_upsert,
    staged_file_load,
)
from tallystar.plans.loading.branch_files import ledger_file_ingest
from tallystar.plans.loading.build import warehouse_build
from tallystar.plans.loading.corrections import fact_corrections_merge
from tallystar.plans.loading.cycle import warehouse_update_cycle
from tallystar.plans.loading.incremental import ledger_incremental_load
from tallystar.plans.loading.releases import gated_publish

__all__ = [
    "fact_corrections_merge",
    "gated_publish",
    "ledger_file_ingest",
    "ledger_incremental_load",
    "load_by_name",
    "staged_fact_upsert",
    "staged_file_load",
    "warehouse_build",
    "warehouse_update_cycle",
]
