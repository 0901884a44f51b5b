"""Data quality gates for the model's primary key, not-null and check constraints."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import DataQualityError
from tallystar.functions.decimals import count_sum
from tallystar.functions.flags import any_of, count_true
from tallystar.model import BASE_TABLES, TableSpec
from tallystar.operators.joins import lookup_join, filter_to_key_range
from tallystar.sources.warehouse import Draft, Warehouse

FAILED_RULES_COLUMN = "broken_rules"
GATES = ("primary_key", "not_null", "any_check")


def evaluate_table_gates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per table rule with its violation count, computed in a single scan.

    ``primary_key`` counts rows beyond the first for each key, and ``not_null`` counts null values.
    As in SQL, nulls pass check constraints and are handled by ``not_null``.
    """
    rule_aggs = {
        "primary_key": F.count("*") - 1,
        "not_null": F.sum(count_true(F.col(name).isNull() for name in spec.required)),
        **{rule: F.count_if(~F.expr(check)) for rule, check in spec.checks.items()},
    }
    return (
        df.groupBy(*spec.key)
        .agg(*(violations.alias(rule) for rule, violations in rule_aggs.items()))
        .agg(*(count_sum(rule).alias(rule) for rule in rule_aggs))
        .select(F.lit(spec.name).alias("table_name"), *rule_aggs)
        .unpivot("table_name", list(rule_aggs), "rule", "violations")
        .withColumn("passed", F.col("violations") == 0)
    )


def build_gate_report(tables: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Evaluate every rule for every table, without stopping at the first failure."""
    return reduce(
        DataFrame.union,
        (evaluate_table_gates(tables[spec.name], spec) for spec in specs),
    )


def failed_gates(report: DataFrame) -> list[str]:
    """Return one message per failed rule, or an empty list if all rules passed."""
    failures = report.where(~F.col("passed")).collect()
    return sorted(f"{row.table_name}.{row.rule}: {row.violations}" for row in failures)


def require_gates_pass(report: DataFrame) -> None:
    failures = failed_gates(report)
    if failures:
        raise DataQualityError(f"quality gates failed: {'; '.join(failures)}")


def with_failed_rules(
    incoming: DataFrame, spec: TableSpec, published: Warehouse | None
) -> DataFrame:
    """Add ``broken_rules``. Primary keys must be unique across incoming and ``published`` rows."""
    keys = incoming.select(*spec.key)
    if published is not None and spec.name in published:
        existing_keys = filter_to_key_range(
            published[spec.name], incoming, spec.key[0]
        ).select(*spec.key)
        keys = keys.union(lookup_join(existing_keys, keys.distinct(), spec.key, "semi"))
    duplicate_keys = (
        keys.groupBy(*spec.key).agg(F.count("*").alias("_uses")).where("_uses > 1")
    )
    violations = [
        F.isnotnull("_uses"),
        any_of(map(F.isnull, spec.required)),
        *(~F.expr(check) for check in spec.checks.values()),
    ]
    failed_rules = F.array_compact(F.array(*map(F.when, violations, spec.rules)))
    joined = lookup_join(incoming, duplicate_keys, spec.key, "left")
    return joined.withColumn(FAILED_RULES_COLUMN, failed_rules).drop("_uses")


def violation_counts(spec: TableSpec) -> dict[str, Column]:
    """Return aggregates counting total rows and rule violations in ``with_failed_rules`` output."""
    violations = {
        rule: F.array_contains(FAILED_RULES_COLUMN, rule) for rule in spec.rules
    }
    violations["any_check"] = any_of(violations[rule] for rule in spec.checks)
    return {"offered": F.count("*")} | {
        rule: F.count_if(condition) for rule, condition in violations.items()
    }


def validate_new_rows(
    drafts: Iterable[Draft], published: Warehouse | None = None
) -> None:
    """Raise ``DataQualityError`` if new base table rows fail a rule. Ignore existing violations."""
    drafts_by_name = {draft.name: draft for draft in drafts}
    violations = (
        with_failed_rules(drafts_by_name[spec.name].rows, spec, published).select(
            F.lit(spec.name).alias("table_name"),
            F.explode(FAILED_RULES_COLUMN).alias("rule"),
        )
        for spec in BASE_TABLES
        if spec.name in drafts_by_name
    )
    grouped = reduce(DataFrame.union, violations).groupBy("table_name", "rule")
    require_gates_pass(
        grouped.agg(F.count("*").alias("violations"), F.lit(False).alias("passed"))
    )
