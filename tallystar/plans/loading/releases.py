"""Publish releases that pass the data quality gates."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import DataQualityError
from tallystar.functions.decimals import money_sum
from tallystar.model import BASE_TABLES, FACT_TRANSACTION, MONEY, TABLES
from tallystar.operators.conform import conform_all, split_invalid_rows
from tallystar.operators.gates import (
    FAILED_RULES_COLUMN,
    GATES,
    violation_counts,
    with_failed_rules,
)
from tallystar.operators.summaries import publish_with_summaries
from tallystar.session import run_concurrently
from tallystar.sources.literals import literal_rows
from tallystar.sources.scratch import snapshot
from tallystar.sources.staging import staged_parts, union_mixed_schemas
from tallystar.sources.warehouse import Draft, Warehouse, open_target

ATTEMPTS = "release_attempts"
VIOLATIONS = "gate_violations"
ATTEMPT_COLUMNS = (
    "release_name string, attempt int, offered_rows bigint, key_breaks bigint, null_breaks bigint, "
    "check_breaks bigint, published boolean, visible_rows bigint, visible_amount decimal(28,2)"
)
VIOLATION_COLUMNS = "release_name string, attempt int, table_name string, rule string, violations bigint"

# Maps each table in an attempt to its row count and its violation counts per gate and rule.
ViolationCounts = dict[str, dict[str, int]]


def gated_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Publish the source tables and then the staged facts, each after passing all quality gates.

    Each release is atomic. A blocked release is retried without its invalid rows, which are written
    to ``quarantined_<table>``. Staged rows that do not fit their column types are written to
    ``oversized_staged_rows``. ``gate_violations`` records counts by table and rule. A restart skips
    releases already published to the target. Returns the log of all attempts.
    """
    source_tables = Warehouse(spark, source)
    warehouse = open_target(spark, target)
    if "MIGRATION" not in warehouse.progress:
        migration = {
            spec.name: conform_all(
                staged_parts(source_tables, spec.name), spec, load_ts
            )
            for spec in BASE_TABLES
        }
        publish_release(warehouse, "MIGRATION", migration)
    if "INCREMENT" not in warehouse.progress:
        valid_parts, invalid_parts = split_invalid_rows(
            staged_parts(source_tables, "staged_facts"), FACT_TRANSACTION
        )
        oversized = union_mixed_schemas(invalid_parts).withColumn(
            "reasons", F.lit("OUT_OF_RANGE")
        )
        increment = {
            FACT_TRANSACTION.name: conform_all(valid_parts, FACT_TRANSACTION, load_ts)
        }
        oversized_draft = warehouse.stage("oversized_staged_rows", oversized)
        publish_release(warehouse, "INCREMENT", increment, oversized_draft)
    return warehouse[ATTEMPTS]


def publish_release(
    warehouse: Warehouse,
    release: str,
    incoming: Mapping[str, DataFrame],
    *extra_drafts: Draft,
) -> None:
    """Validate conformed rows and append the valid ones in a single commit with the audit logs."""
    spark = warehouse.spark
    is_valid = F.size(FAILED_RULES_COLUMN) == 0

    def for_each_table(action) -> dict:
        return dict(
            zip(
                incoming,
                run_concurrently(spark, (partial(action, name) for name in incoming)),
            )
        )

    def validate_table(name: str):
        checked = with_failed_rules(incoming[name], TABLES[name], warehouse)
        return snapshot(checked, **violation_counts(TABLES[name]))

    def stage_valid_rows(name: str) -> Draft:
        return warehouse.stage_append(
            name, validated[name].rows.where(is_valid).drop(FAILED_RULES_COLUMN)
        )

    def revalidate_table(name: str) -> dict[str, int]:
        counts = (
            count.alias(rule) for rule, count in violation_counts(TABLES[name]).items()
        )
        checked = with_failed_rules(drafts[name].rows, TABLES[name], warehouse)
        return checked.agg(*counts).first().asDict()

    validated = for_each_table(validate_table)
    drafts = for_each_table(stage_valid_rows)
    gate_results = [{name: table.figures for name, table in validated.items()}]
    if _is_blocked(gate_results[0]):
        gate_results.append(for_each_table(revalidate_table))
    if _is_blocked(gate_results[-1]):
        raise DataQualityError(
            f"{release} breaks the gates even without its quarantined rows"
        )

    logs = _build_release_logs(
        release, gate_results, warehouse, warehouse.preview(*drafts.values())
    )
    for name, table in validated.items():
        if _is_blocked({name: table.figures}):
            invalid_rows = table.rows.where(~is_valid)
            logs[f"quarantined_{name}"] = invalid_rows.withColumn(
                "release_name", F.lit(release)
            )
    log_drafts = run_concurrently(
        spark, (partial(warehouse.stage_append, *log) for log in logs.items())
    )
    all_drafts = [*drafts.values(), *log_drafts, *extra_drafts]
    publish_with_summaries(warehouse, all_drafts, progress={release: len(gate_results)})
    for table in validated.values():
        table.discard()


def _is_blocked(gate_result: ViolationCounts) -> bool:
    return any(counts[gate] for counts in gate_result.values() for gate in GATES)


def _build_release_logs(
    release: str,
    gate_results: list[ViolationCounts],
    before: Warehouse,
    after: Warehouse,
) -> dict[str, DataFrame]:
    attempts, violations = [], []
    for attempt, gate_result in enumerate(gate_results, 1):
        totals = [
            sum(counts[name] for counts in gate_result.values())
            for name in ("offered", *GATES)
        ]
        passed = not _is_blocked(gate_result)
        attempts.append(
            (
                release,
                attempt,
                *totals,
                passed,
                *_published_totals(after if passed else before),
            )
        )
        for name, counts in gate_result.items():
            violations += [
                (release, attempt, name, r, counts[r]) for r in TABLES[name].rules
            ]
    return {
        ATTEMPTS: literal_rows(before.spark, attempts, ATTEMPT_COLUMNS),
        VIOLATIONS: literal_rows(before.spark, violations, VIOLATION_COLUMNS),
    }


def _published_totals(warehouse: Warehouse) -> tuple:
    """Return the combined row count of the six base tables and the total transaction amount."""
    amounts = (
        warehouse.get(spec.name, spec.schema).select(
            (
                F.col("transaction_amount") if spec is FACT_TRANSACTION else F.lit(None)
            ).cast(MONEY)
        )
        for spec in BASE_TABLES
    )
    all_amounts = reduce(DataFrame.union, amounts).toDF("amount")
    return all_amounts.agg(F.count("*"), money_sum("amount")).first()
