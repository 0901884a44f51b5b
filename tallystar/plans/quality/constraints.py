"""Constraint validation, fact deduplication and quarantine of invalid facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import any_of, true_condition_names
from tallystar.model import BASE_TABLES, FACT_TRANSACTION, LOAD_TIME, SUMMARY_TABLES
from tallystar.operators.facts import find_duplicate_keys
from tallystar.operators.gates import build_gate_report, require_gates_pass
from tallystar.operators.history import count_history_violations
from tallystar.operators.joins import lookup_join
from tallystar.operators.summaries import publish_with_summaries
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse, open_for_rewrite

FACTS = FACT_TRANSACTION.name


def quality_report(
    spark: SparkSession,
    source: str,
    *,
    with_summaries: bool = False,
    strict: bool = False
) -> DataFrame:
    """Report violations of every key, not-null and check constraint in the warehouse.

    All quality gates run even if some fail. With ``strict``, any failure raises a
    ``DataQualityError`` listing the failed gates, and the CLI exits with an error.
    """
    specs = BASE_TABLES + SUMMARY_TABLES if with_summaries else BASE_TABLES
    report = build_gate_report(Warehouse(spark, source), specs)
    if strict:
        report = materialize(report)
        require_gates_pass(report)
    return report


def account_history_check(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts with overlaps, gaps, empty intervals or not exactly one current version."""
    interval_violations = (
        F.col("empty_intervals") + F.col("overlap_count") + F.col("gap_count")
    )
    violations = count_history_violations(Warehouse(spark, source)["dim_account"])
    return violations.where((F.col("current_rows") != 1) | (interval_violations > 0))


def fact_deduplication(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the fact table by key, keeping the latest load, then the largest amount.

    Removed rows are written to ``surplus_facts``. Returns each retained row with its key's
    ``copies`` and ``variants`` counts; multiple variants indicate conflicting loads rather than
    exact duplicates. Only duplicate keys are compared, with file path and row index breaking ties.
    """
    tables = Warehouse(spark, source)
    facts = tables[FACTS]
    warehouse = open_for_rewrite(tables, target, FACTS)
    row_position = F.struct("_metadata.file_path", "_metadata.row_index")
    ranked_facts = facts.withColumn(
        "claim", F.struct(LOAD_TIME, "transaction_amount", row_position)
    )
    duplicate_stats = (
        lookup_join(
            ranked_facts, find_duplicate_keys(facts), "transaction_key", "left_semi"
        )
        .groupBy(*facts.drop(LOAD_TIME).columns)
        .agg(F.count("*").alias("copies"), F.max("claim").alias("claim"))
        .groupBy("transaction_key")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.max("claim").alias("best_claim"),
        )
    )
    count_columns = ("copies", "variants")
    is_retained = F.col("claim") == F.coalesce("best_claim", "claim")
    flagged_facts = (
        lookup_join(
            ranked_facts, materialize(duplicate_stats), "transaction_key", "left"
        )
        .select(*facts.columns, *count_columns, is_retained.alias("survives"))
        .fillna(1, count_columns)
    )
    retained, duplicates = warehouse.stage_split(
        FACTS, flagged_facts, F.col("survives"), "surplus_facts"
    )
    staged_tables = [
        staged.hiding(*count_columns, "survives") for staged in (retained, duplicates)
    ]
    publish_with_summaries(warehouse, staged_tables, touched=duplicates.rows)
    return retained.rows.select(
        "transaction_key", LOAD_TIME, "transaction_amount", *count_columns
    )


def fact_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid rows to the fact table and constraint violations to ``quarantined_facts``.

    All rows sharing a duplicate key are quarantined. Returns each quarantined row with all of its
    failure reasons and null columns.
    """
    tables = Warehouse(spark, source)
    facts = tables[FACTS]
    warehouse = open_for_rewrite(tables, target, FACTS)
    null_checks = {name: F.isnull(name) for name in FACT_TRANSACTION.required}
    violations = {
        "DUPLICATE_KEY": F.col("copies").isNotNull(),
        "NULL_REQUIRED": any_of(null_checks.values()),
        "NEGATIVE_AMOUNT": F.col("transaction_amount") < 0,
    }
    flagged_facts = lookup_join(
        facts, materialize(find_duplicate_keys(facts)), "transaction_key", "left"
    )
    audit_columns = {
        "reasons": true_condition_names(violations),
        "null_columns": true_condition_names(null_checks),
    }
    valid, quarantine = warehouse.stage_split(
        FACTS,
        flagged_facts.withColumns(audit_columns).drop("copies"),
        F.isnull("reasons"),
        "quarantined_facts",
    )
    publish_with_summaries(
        warehouse, [valid.hiding(*audit_columns), quarantine], touched=quarantine.rows
    )
    return quarantine.rows.select(
        "transaction_key", LOAD_TIME, "transaction_amount", *audit_columns
    )
