"""Reconciliation of loaded facts against their source feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.functions.decimals import count_sum
from tallystar.functions.flags import true_condition_names
from tallystar.functions.steps import date_key, step_date, step_hour
from tallystar.model import FACT_TRANSACTION, FLAG, LOAD_TIME, MONEY
from tallystar.operators.conform import lower_case_names
from tallystar.operators.facts import FACT_COLUMN_RENAMES
from tallystar.operators.joins import lookup_join, filter_to_key_range
from tallystar.operators.ledger import deduplicate_transactions
from tallystar.sources.scratch import snapshot
from tallystar.sources.warehouse import Warehouse

KEY = "transaction_key"
WIDE_DECIMAL = DecimalType(38, 6)

# Up to this many staged rows per key, a join is cheaper than unpivoting all columns.
PAIRING_LIMIT = 16


def ledger_fact_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return each stored fact that the ledger redelivers, with its mismatches in ``differences``.

    An incremental load skips these transactions, which is only correct if nothing differs. Hour,
    type, amount, balances and fraud label are compared using null-safe equality.
    """
    warehouse = Warehouse(spark, source)
    ledger = deduplicate_transactions(
        warehouse["ledger"],
        date_key(step_date(), step_hour()).alias("hour"),
        F.col("type_code").alias("code"),
        F.col("is_fraud").alias("label"),
        *FACT_COLUMN_RENAMES,
    )
    facts = filter_to_key_range(warehouse["fact_transaction"], warehouse["ledger"], KEY)
    matched = (
        lookup_join(facts, ledger, KEY)
        .join(
            warehouse["dim_transaction_type"].drop(LOAD_TIME),
            "transaction_type_key",
            "left",
        )
        .withColumn("is_fraud", F.col("is_fraud").cast(FLAG))
    )
    mapping = {
        "hour": "date_key",
        "code": "type_code",
        **FACT_COLUMN_RENAMES,
        "label": "is_fraud",
    }
    mismatches = {
        dst: ~F.col(dst).eqNullSafe(F.col(src)) for src, dst in mapping.items()
    }
    return matched.select(
        KEY,
        LOAD_TIME,
        F.col("transaction_amount").alias("stored_amount"),
        F.col("amount").alias("ledger_amount"),
        true_condition_names(mismatches).alias("differences"),
    )


def load_column_diff(spark: SparkSession, source: str) -> DataFrame:
    """Count mismatches per column over all pairs of staged and loaded rows with the same key.

    Staged amounts are rounded to cents, flags compare as zero or non-zero, and equality is
    null-safe. Keys with few staged rows are joined. Skewed keys avoid the join: their exact pair
    counts are derived from the value frequencies on each side.
    """
    warehouse = Warehouse(spark, source)
    extract = lower_case_names(warehouse["staged_facts"])
    columns = [
        n for n in FACT_TRANSACTION.attributes if n in extract.columns and n != KEY
    ]
    staged = extract.select(KEY, *map(_normalize_column, columns))
    loaded = warehouse["fact_transaction"].select(KEY, *map(_normalize_column, columns))

    skewed = snapshot(staged.groupBy(KEY).count().where(F.col("count") > PAIRING_LIMIT))
    if not skewed.row_count:
        return _reconcile_by_join(staged, loaded, columns)
    join_diff = _reconcile_by_join(
        lookup_join(staged, skewed.rows, KEY, "left_anti"), loaded, columns
    )
    skewed_diff = _reconcile_by_counts(
        lookup_join(staged, skewed.rows, KEY, "left_semi"),
        lookup_join(loaded, skewed.rows, KEY, "left_semi"),
        columns,
    )
    return (
        join_diff.unionByName(skewed_diff)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("compared_pairs", "mismatches", "null_mismatches")
            ),
            F.min("first_transaction_key").alias("first_transaction_key"),
        )
    )


def _normalize_column(name: str) -> Column:
    dtype = FACT_TRANSACTION.attributes[name]
    if dtype == FLAG:
        return F.col(name).cast(FLAG).cast("int").alias(name)
    return F.round(name, MONEY.scale).alias(name) if dtype == MONEY else F.col(name)


def _reconcile_by_join(
    staged: DataFrame, loaded: DataFrame, columns: list[str]
) -> DataFrame:
    def aggregate_mismatches(name: str) -> Column:
        loaded_value = F.col(name)
        staged_value = F.col(f"staged_{name}")
        is_mismatch = ~loaded_value.eqNullSafe(staged_value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("compared_pairs"),
            F.count_if(is_mismatch).alias("mismatches"),
            F.count_if(loaded_value.isNull() != staged_value.isNull()).alias(
                "null_mismatches"
            ),
            F.min(F.when(is_mismatch, F.col(KEY))).alias("first_transaction_key"),
        )

    renamed = staged.withColumnsRenamed({name: f"staged_{name}" for name in columns})
    column_stats = F.array(*map(aggregate_mismatches, columns)).alias("tallies")
    return (
        lookup_join(loaded, renamed, KEY).agg(column_stats).select(F.inline("tallies"))
    )


def _reconcile_by_counts(
    staged: DataFrame, loaded: DataFrame, columns: list[str]
) -> DataFrame:
    in_staged = F.col("in_staged")
    in_loaded = F.col("in_loaded")
    is_null = F.col("value").isNull()
    pair_count = F.sum(in_staged) * F.sum(in_loaded)
    staged_null_mismatches = count_sum(in_staged, is_null) * count_sum(
        in_loaded, ~is_null
    )
    loaded_null_mismatches = count_sum(in_staged, ~is_null) * count_sum(
        in_loaded, is_null
    )
    return (
        staged.withColumn("is_staged", F.lit(True))
        .union(loaded.withColumn("is_staged", F.lit(False)))
        .withColumns({name: F.col(name).cast(WIDE_DECIMAL) for name in columns})
        .unpivot([KEY, "is_staged"], columns, "column_name", "value")
        .groupBy(KEY, "column_name", "value")
        .agg(
            F.count_if("is_staged").alias("in_staged"),
            F.count_if(~F.col("is_staged")).alias("in_loaded"),
        )
        .groupBy(KEY, "column_name")
        .agg(
            pair_count.alias("compared_pairs"),
            (pair_count - F.sum(in_staged * in_loaded)).alias("mismatches"),
            (staged_null_mismatches + loaded_null_mismatches).alias("null_mismatches"),
        )
        .withColumn(
            "first_transaction_key", F.when(F.col("mismatches") > 0, F.col(KEY))
        )
        .drop(KEY)
    )
