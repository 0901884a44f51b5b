"""Load staged backfill files into the transaction fact table by overwrite, append or upsert.

Each Parquet file is mapped to the fact table using its own schema. Rows can be heavily skewed by
file or transaction key, so per-group results are aggregated first and joined back with a splittable
join instead of being computed with a window function.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import any_of, first_true_name, true_condition_names
from tallystar.model import FACT_TRANSACTION, FLAG, LOAD_TIME, MONEY_TOTAL
from tallystar.operators.conform import (
    conform_all,
    has_cast_error,
    load_time,
    lower_case_names,
    missing_columns,
    split_invalid_rows,
)
from tallystar.operators.facts import get_partition_days, aggregate_facts
from tallystar.operators.joins import (
    lookup_join,
    bloom_might_contain,
    filter_to_key_range,
)
from tallystar.operators.summaries import publish_with_summaries
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize, snapshot
from tallystar.sources.staging import staged_parts, union_mixed_schemas
from tallystar.sources.warehouse import (
    Warehouse,
    cast_to_schema,
    open_target,
    open_working_copy,
)

FACTS = FACT_TRANSACTION.name
HISTORY = "load_history"
LINEAGE = ("staged_id", "source_file")


def load_by_name(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None
) -> DataFrame:
    """Overwrite the transaction fact table from staged files, tolerating schema drift.

    Missing columns take their defaults. A file with a value that cannot be cast to its column type
    is rejected entirely and recorded in ``failed_files``. Returns the loaded rows, each with its
    source ``staged_id``.
    """
    parts = staged_parts(Warehouse(spark, source), "staged_facts")
    warehouse = open_target(spark, target)
    valid_parts, invalid_parts = split_invalid_rows(parts, FACT_TRANSACTION)
    conformed = conform_all(valid_parts, FACT_TRANSACTION, load_ts, keep=LINEAGE)
    failed = warehouse.stage(
        "failed_files",
        union_mixed_schemas(invalid_parts)
        .groupBy("source_file")
        .agg(F.count("*").alias("misfit_rows")),
    )
    loadable = lookup_join(conformed, failed.rows, "source_file", "left_anti").drop(
        "source_file"
    )
    facts = warehouse.stage(FACTS, loadable).hiding("staged_id")
    publish_with_summaries(warehouse, [facts, failed], load_ts=load_ts)
    return facts.rows


def staged_file_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None
) -> DataFrame:
    """Append each staged file to the transaction fact table atomically and idempotently.

    A file fails if it lacks a required column, or if a row lacks a required value, overflows a
    column or has a negative amount; those rows go to ``bad_staged_rows``. The table
    ``load_history`` is published together with the facts. On a rerun, loaded files are skipped and
    failed files are revalidated. Returns the load history.
    """
    parts = [
        _with_reject_reasons(p)
        for p in staged_parts(Warehouse(spark, source), "staged_facts")
    ]
    warehouse = open_target(spark, target)
    if HISTORY in warehouse:
        loaded_files = warehouse[HISTORY].where(F.col("status") == "LOADED")
        parts = [
            lookup_join(part, loaded_files, "source_file", "left_anti")
            for part in parts
        ]

    checked_rows = union_mixed_schemas(parts)
    is_invalid = F.isnotnull("reasons")
    file_stats = materialize(
        checked_rows.groupBy("source_file").agg(
            F.count("*").alias("staged_rows"), F.count_if(is_invalid).alias("bad_rows")
        )
    )
    conformed = conform_all(
        (part.where(~is_invalid) for part in parts), FACT_TRANSACTION, load_ts, LINEAGE
    )
    failed = file_stats.where(F.col("bad_rows") > 0)
    facts = warehouse.stage_append(
        FACTS, lookup_join(conformed, failed, "source_file", "left_anti")
    )

    def upsert_by_file(name: str, new_rows: DataFrame) -> DataFrame:
        retained = lookup_join(
            warehouse.get(name, new_rows.schema), file_stats, "source_file", "left_anti"
        )
        return union_mixed_schemas([retained, new_rows])

    history = _file_history(file_stats, facts.rows).withColumn(
        LOAD_TIME, load_time(load_ts)
    )
    entries = {HISTORY: history, "bad_staged_rows": checked_rows.where(is_invalid)}
    logs = warehouse.stage_all(
        {name: upsert_by_file(name, entries[name]) for name in entries}
    )
    publish_with_summaries(
        warehouse, [facts.hiding(*LINEAGE), *logs], facts.rows, load_ts
    )
    return warehouse[HISTORY].drop(LOAD_TIME)


def _with_reject_reasons(staged: DataFrame) -> DataFrame:
    staged = lower_case_names(staged)
    required = [name for name in FACT_TRANSACTION.required if name in staged.columns]
    missing = missing_columns(staged, FACT_TRANSACTION)
    staged = staged.withColumns(
        {n: F.lit(None).cast(FACT_TRANSACTION.columns[n]) for n in missing}
    )
    reject_conditions = {
        "MISSING_COLUMN": F.lit(bool(missing)),
        "NULL_REQUIRED": any_of(map(F.isnull, required)),
        "OUT_OF_RANGE": has_cast_error(staged, FACT_TRANSACTION),
        "NEGATIVE_AMOUNT": F.col("transaction_amount").try_cast(MONEY_TOTAL) < 0,
    }
    return staged.withColumn("reasons", true_condition_names(reject_conditions))


def _file_history(file_stats: DataFrame, written_facts: DataFrame) -> DataFrame:
    """Build per-file load history, computing loaded totals from written rather than input rows."""
    loaded_totals = aggregate_facts(written_facts, "source_file")
    return file_stats.join(loaded_totals, "source_file", "left").select(
        *file_stats.columns,
        F.when(F.col("bad_rows") == 0, "LOADED").otherwise("FAILED").alias("status"),
        F.zeroifnull("facts").alias("rows_loaded"),
        F.zeroifnull("amount").alias("amount_loaded"),
    )


def staged_fact_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None
) -> DataFrame:
    """Upsert the latest staged row per transaction into the fact table and return its merge action.

    The row replaces all existing rows with its key, or is inserted. Updates keep existing values
    for columns missing from the backfill, and unchanged rows keep their load time, so the merge is
    idempotent. Rows with a value that cannot be cast are quarantined in ``set_aside_staged_rows``.

    The upsert applies to ``target``, which starts as a working copy of ``source``. Only day
    partitions that lose or gain a row are rewritten, together with their summaries.
    """
    tables = Warehouse(spark, source)
    parts = staged_parts(tables, "staged_facts")
    warehouse = open_working_copy(tables, target)
    actions = upsert_staged(parts, warehouse, load_ts)
    merged_facts = filter_to_key_range(warehouse[FACTS], actions, "transaction_key")
    return lookup_join(merged_facts, actions, "transaction_key").select(
        *actions.columns, "transaction_amount", F.col("is_fraud").cast(FLAG)
    )


def upsert_staged(
    parts: Sequence[DataFrame], warehouse: Warehouse, load_ts: datetime | None = None
) -> DataFrame:
    """Upsert staged rows, publish the fact table and return the merge action for each key."""
    valid_parts, invalid_parts = split_invalid_rows(parts, FACT_TRANSACTION)
    tagged_parts = (
        part.withColumn("absent", _missing_columns(part)) for part in valid_parts
    )
    conformed = conform_all(
        tagged_parts, FACT_TRANSACTION, load_ts, keep=["staged_id", "absent"]
    )
    latest_row = F.max_by(F.struct(*conformed.columns), "staged_id")
    latest_staged = snapshot(
        conformed.groupBy("transaction_key").agg(latest_row.alias("winner"))
    )
    may_match = bloom_might_contain(latest_staged, "transaction_key")
    merge_plan = materialize(
        _merge_plan(latest_staged.rows, warehouse[FACTS].where(may_match))
    )

    changes = merge_plan.where(F.col("merge_action") != "UNCHANGED")
    affected_dates = changes.select("date_key").union(
        changes.select(F.explode("stored_hours"))
    )
    # Always include day 0: it holds rows with a null date key, which stored_hours omits.
    affected_files = warehouse.files(FACTS).around(
        {0, *get_partition_days(affected_dates)}
    )
    existing = affected_files.read(warehouse.spark)
    unchanged = lookup_join(
        existing.where(may_match), changes, "transaction_key", "left_anti"
    )
    merged = (
        existing.where(~may_match)
        .union(unchanged)
        .union(cast_to_schema(changes, affected_files.schema))
    )
    writes = [
        partial(warehouse.stage_instead, FACTS, affected_files, merged),
        partial(
            warehouse.stage, "set_aside_staged_rows", union_mixed_schemas(invalid_parts)
        ),
    ]
    publish_with_summaries(
        warehouse, run_concurrently(warehouse.spark, writes), affected_dates, load_ts
    )
    return merge_plan.select(
        "transaction_key", "staged_id", "stored_rows", "merge_action"
    )


def _missing_columns(staged: DataFrame) -> Column:
    missing = [
        name for name in FACT_TRANSACTION.attributes if name not in staged.columns
    ]
    return F.lit(missing).cast("array<string>")


def _merge_plan(latest_staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the merged row, ``stored_rows``, ``stored_hours`` and merge action per staged key."""
    staged_row = F.col("winner")
    dtypes = FACT_TRANSACTION.attributes
    optional_columns = [*FACT_TRANSACTION.optional, *FACT_TRANSACTION.defaults]
    is_provided = dict.fromkeys(dtypes, F.lit(True))
    is_provided |= {
        name: ~F.array_contains(staged_row["absent"], name) for name in optional_columns
    }
    differs = any_of(
        is_provided[n] & ~F.col(n).cast(dtypes[n]).eqNullSafe(staged_row[n])
        for n in dtypes
    )
    matches = (
        lookup_join(
            filter_to_key_range(facts, latest_staged, "transaction_key"),
            latest_staged,
            "transaction_key",
        )
        .groupBy("transaction_key")
        .agg(
            F.count("*").alias("stored_rows"),
            F.collect_set("date_key").alias("stored_hours"),
            F.bool_or(differs).alias("differs"),
            F.max(F.struct(LOAD_TIME, *optional_columns)).alias("latest"),
        )
    )
    is_new = F.col("stored_rows").isNull()
    action = first_true_name(
        {"INSERT": is_new, "UPDATE": (F.col("stored_rows") > 1) | F.col("differs")},
        "UNCHANGED",
    )
    values = {
        name: staged_row[name] for name in latest_staged.schema["winner"].dataType.names
    } | {
        name: F.when(is_new | is_provided[name], staged_row[name]).otherwise(
            F.col("latest")[name]
        )
        for name in optional_columns
    }
    return latest_staged.join(matches, "transaction_key", "left").select(
        *(value.alias(name) for name, value in values.items()),
        F.zeroifnull("stored_rows").alias("stored_rows"),
        "stored_hours",
        action.alias("merge_action"),
    )
