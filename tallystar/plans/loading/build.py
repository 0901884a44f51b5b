"""Full warehouse build from the raw ledger."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import model
from tallystar.functions.accounts import ActivityBandThresholds
from tallystar.functions.decimals import money_sum
from tallystar.functions.flags import any_of
from tallystar.functions.signals import SignalThresholds
from tallystar.operators import dimensions
from tallystar.operators.conform import conform_to_schema
from tallystar.operators.facts import (
    FACT_COLUMN_RENAMES,
    balance_measures,
    derive_facts,
    with_signal_key,
)
from tallystar.operators.gates import build_gate_report, require_gates_pass
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import validate_transactions
from tallystar.operators.summaries import summary_table
from tallystar.session import run_concurrently
from tallystar.sources.literals import literal_rows
from tallystar.sources.scratch import partitioned_snapshot
from tallystar.sources.warehouse import Draft, Warehouse, open_target

CONTROL_COLUMNS = {
    "dim_account": "total_txn_amount",
    "fact_transaction": "transaction_amount",
    "fact_daily_financial_activity": "total_amount",
    "fact_merchant_revenue": "gross_revenue",
}


def warehouse_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    database: str | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
    bands: ActivityBandThresholds = ActivityBandThresholds(),
    load_ts: datetime | None = None,
) -> DataFrame:
    """Build, validate and atomically publish all eight star schema tables from the ledger.

    Transactions that cannot produce a complete fact row are written to ``rejected`` with a reason.
    If a quality gate fails, ``DataQualityError`` is raised and the target is unchanged. ``load_ts``
    defaults to the ledger's latest ``received_ts``, so rebuilds are deterministic. The tables are
    registered in ``database`` if given. Returns the row count and control total of each table.
    """
    source_tables = Warehouse(spark, source)
    warehouse = open_target(spark, target, database)
    is_accepted = F.col("is_accepted")
    validated = partitioned_snapshot(
        _validate_ledger(source_tables).withColumn(
            "is_accepted", F.isnull("reject_reason")
        ),
        "is_accepted",
        latest_arrival=F.max("received_ts"),
        first_step=F.min(F.when(is_accepted, F.col("step"))),
        last_step=F.max(F.when(is_accepted, F.col("step"))),
        # Accepted rows only have mapped type codes, so the collected set is small.
        codes=F.to_json(F.collect_set(F.when(is_accepted, F.col("type_code")))),
    )
    load_ts = load_ts or validated.figures["latest_arrival"]
    accepted = validated.rows.where(is_accepted)
    rejected = validated.rows.where(~is_accepted).drop("is_accepted")

    def stage_table(
        spec: model.TableSpec, build: Callable[..., DataFrame], *inputs
    ) -> Draft:
        control_column = CONTROL_COLUMNS.get(spec.name)
        metrics = {"total": money_sum(control_column)} if control_column else {}
        return warehouse.stage(
            spec.name, conform_to_schema(build(*inputs), spec, load_ts), **metrics
        )

    drafts = run_concurrently(
        spark,
        [
            partial(
                stage_table, model.DIM_ACCOUNT, _build_dim_account, accepted, bands
            ),
            partial(
                stage_table, model.DIM_DATE, _build_dim_date, spark, validated.figures
            ),
            partial(
                stage_table,
                model.DIM_TRANSACTION_TYPE,
                _build_dim_transaction_type,
                source_tables,
                validated.figures,
            ),
            partial(stage_table, model.DIM_RISK_SIGNAL, dimensions.risk_signals, spark),
            partial(
                stage_table, model.DIM_LOCATION, _build_dim_location, source_tables
            ),
            partial(warehouse.stage, model.REJECTED, rejected),
        ],
    )
    star = warehouse.preview(*drafts)
    drafts.append(
        stage_table(model.FACT_TRANSACTION, _build_facts, accepted, star, thresholds)
    )
    star = warehouse.preview(*drafts)
    drafts += run_concurrently(
        spark,
        (
            partial(stage_table, spec, summary_table, star, spec, load_ts)
            for spec in model.SUMMARY_TABLES
        ),
    )
    validated.discard()

    require_gates_pass(
        build_gate_report(warehouse.preview(*drafts), model.TABLES.values())
    )
    warehouse.publish_afresh(*drafts)
    totals = [
        (draft.name, draft.figures["rows"], draft.figures.get("total"))
        for draft in drafts
    ]
    schema = "table_name string, row_count bigint, total_amount decimal(28,2)"
    return literal_rows(spark, totals, schema)


def _validate_ledger(given: Warehouse) -> DataFrame:
    """Validate the ledger, also rejecting rows whose delta or variance overflows its column."""
    transaction_types = given["dim_transaction_type"]
    validated = validate_transactions(given["ledger"], transaction_types)
    has_overflow = any_of(
        m.try_cast(model.MONEY).isNull() for m in balance_measures().values()
    )
    return (
        validated.join(
            transaction_types.select("type_code", "fund_direction"), "type_code", "left"
        )
        .withColumns(
            {
                fact_column: F.col(name)
                for name, fact_column in FACT_COLUMN_RENAMES.items()
            }
        )
        .withColumn(
            "reject_reason",
            F.coalesce("reject_reason", F.when(has_overflow, "OUT_OF_RANGE")),
        )
        .select(*validated.columns)
    )


def _build_dim_account(accepted: DataFrame, bands: ActivityBandThresholds) -> DataFrame:
    versions = dimensions.build_initial_account_versions(
        dimensions.account_totals(accepted), bands
    )
    return dimensions.with_new_account_keys(versions, ["account_id"])


def _build_dim_date(spark: SparkSession, figures: dict) -> DataFrame:
    step_bounds = literal_rows(
        spark, [(figures["first_step"],), (figures["last_step"],)], "step int"
    )
    return dimensions.calendar_hours(dimensions.ledger_days(step_bounds))


def _build_dim_transaction_type(given: Warehouse, figures: dict) -> DataFrame:
    is_used = F.col("type_code").isin(json.loads(figures["codes"]))
    return given["dim_transaction_type"].drop(model.LOAD_TIME).where(is_used)


def _build_dim_location(given: Warehouse) -> DataFrame:
    locations = conform_to_schema(given["dim_location"], model.DIM_LOCATION).drop(
        model.LOAD_TIME
    )
    return locations.unionByName(
        dimensions.missing_unknown_location(locations), allowMissingColumns=True
    )


def _build_facts(
    accepted: DataFrame, star: Warehouse, thresholds: SignalThresholds
) -> DataFrame:
    transactions = with_signal_key(accepted, star["dim_risk_signal"], thresholds)
    for side in ("orig", "dest"):
        account_keys = star["dim_account"].select(
            F.col("account_id").alias(f"{side}_id"),
            F.col("account_key").alias(f"{side}_account_key"),
        )
        transactions = lookup_join(transactions, account_keys, f"{side}_id")
    return derive_facts(
        transactions, star["dim_transaction_type"], star["dim_location"]
    )
