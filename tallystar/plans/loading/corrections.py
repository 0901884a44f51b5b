"""Merge late-arriving amendments and voids into stored transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import model
from tallystar.functions.flags import any_of, null_as_false
from tallystar.model import FACT_TRANSACTION, FLAG, VOIDED_FACTS
from tallystar.operators.corrections import compute_net_changes
from tallystar.operators.facts import get_partition_days
from tallystar.operators.joins import (
    lookup_join,
    bloom_might_contain,
    filter_to_key_range,
)
from tallystar.operators.summaries import publish_with_summaries
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize, snapshot
from tallystar.sources.warehouse import Warehouse, cast_to_schema, open_working_copy

FACTS = FACT_TRANSACTION.name
KEY = "transaction_key"
APPLIED = model.APPLIED_CORRECTIONS
UNMATCHED = model.UNMATCHED_CORRECTIONS


def fact_corrections_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update amounts and fraud labels in the transaction fact table and delete voided rows.

    Changes apply to ``target``, which starts as a working copy of ``source``. Only day partitions
    with changed rows are rewritten, along with their summaries. Corrections are logged and voided
    rows are retained in ``voided_facts``, so the result does not depend on which run receives a
    correction, and a later amendment reverses a void. Corrections for unknown transactions are
    stored in ``unmatched_corrections`` and retried on the next run.

    Other columns are not recomputed, so ``derived_measure_audit`` will report variances made stale
    by an amended amount. Returns the merged fact table with the correction count for each row.
    """
    source_tables = Warehouse(spark, source)
    warehouse = open_working_copy(source_tables, target)
    merge_corrections(source_tables["fact_corrections"], warehouse)
    return lookup_join(
        warehouse[FACTS], compute_net_changes(warehouse[APPLIED]), KEY, "left"
    ).select(
        KEY,
        "date_key",
        "transaction_amount",
        F.col("is_fraud").cast(FLAG),
        F.zeroifnull("corrections").alias("corrections"),
    )


def merge_corrections(corrections: DataFrame, warehouse: Warehouse) -> None:
    """Apply ``corrections`` and publish the fact table with its summaries."""
    fact_files = warehouse.files(FACTS)
    unmatched = warehouse.get(UNMATCHED, corrections.schema)
    pending_snapshot = snapshot(
        corrections.unionByName(unmatched, allowMissingColumns=True).distinct()
    )
    pending = pending_snapshot.rows
    may_match = bloom_might_contain(pending_snapshot, KEY)

    def filter_to_pending_keys(df: DataFrame) -> DataFrame:
        candidates = filter_to_key_range(df, pending, KEY).where(may_match)
        return lookup_join(candidates, pending.select(KEY), KEY, "semi")

    pending_without_notes = pending.drop("case_note")
    applied = filter_to_pending_keys(
        warehouse.get(APPLIED, pending_without_notes.schema)
    )
    changes = materialize(
        compute_net_changes(pending_without_notes.unionByName(applied))
    )
    matched_active = materialize(filter_to_pending_keys(warehouse[FACTS]))
    voided = cast_to_schema(
        warehouse.get(VOIDED_FACTS, fact_files.schema), fact_files.schema
    )
    # If a transaction was reloaded after being voided, its old voided rows are obsolete.
    matched_voided = lookup_join(
        filter_to_pending_keys(voided),
        matched_active.select(KEY).distinct(),
        KEY,
        "anti",
    )
    matched = matched_active.union(matched_voided)

    is_void = F.col("is_void")
    corrected_columns = _corrected_columns(matched_active)
    is_changed = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in corrected_columns.items()
    )
    outdated = lookup_join(matched_active, changes, KEY, "semi", is_void | is_changed)
    restored = lookup_join(matched_voided, changes, KEY, "semi", ~is_void)
    affected_date_keys = materialize(
        outdated.union(restored).select("date_key").distinct()
    )
    affected_files = fact_files.around(get_partition_days(affected_date_keys))
    partition_facts = affected_files.read(warehouse.spark)
    merged = (
        lookup_join(
            partition_facts.where(may_match).union(restored), changes, KEY, "left"
        )
        .where(~null_as_false(is_void))
        .withColumns(corrected_columns)
        .select(*fact_files.schema.names)
        .union(partition_facts.where(~may_match))
    )

    updated_voided = lookup_join(voided, changes, KEY, "anti")
    updated_voided = updated_voided.union(
        lookup_join(matched, changes, KEY, "semi", is_void)
    )
    matched_keys = matched.select(KEY).distinct()
    newly_applied = lookup_join(
        pending_without_notes, matched_keys, KEY, "semi"
    ).subtract(applied)
    writes = [
        partial(warehouse.stage_instead, FACTS, affected_files, merged),
        partial(warehouse.stage, VOIDED_FACTS, updated_voided),
        partial(
            warehouse.stage, UNMATCHED, lookup_join(pending, matched_keys, KEY, "anti")
        ),
        partial(warehouse.stage_append, APPLIED, newly_applied),
    ]
    publish_with_summaries(
        warehouse, run_concurrently(warehouse.spark, writes), affected_date_keys
    )


def _corrected_columns(facts: DataFrame) -> dict[str, Column]:
    new_label = F.col("new_is_fraud").cast(FLAG).cast(facts.schema["is_fraud"].dataType)
    new_amount = F.col("new_amount").cast(facts.schema["transaction_amount"].dataType)
    return {
        "transaction_amount": F.coalesce(new_amount, "transaction_amount"),
        "is_fraud": F.coalesce(new_label, "is_fraud"),
    }
