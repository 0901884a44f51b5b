"""Warehouse migration: export, typed load, reconciliation and data layout."""

from tallystar.plans.migration.export import warehouse_export
from tallystar.plans.migration.layout import clustered_date_scan
from tallystar.plans.migration.load import warehouse_load
from tallystar.plans.migration.migrate import warehouse_migration

__all__ = [
    "clustered_date_scan",
    "warehouse_export",
    "warehouse_load",
    "warehouse_migration",
]
