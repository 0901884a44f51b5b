"""Incremental load of new ledger transactions into an existing warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import model
from tallystar.functions.accounts import ActivityBandThresholds
from tallystar.functions.decimals import money_sum
from tallystar.functions.flags import first_true_name
from tallystar.functions.signals import SignalThresholds
from tallystar.functions.steps import date_key, step_date, step_hour
from tallystar.model import REJECTED
from tallystar.operators import dimensions
from tallystar.operators.conform import conform_to_schema
from tallystar.operators.facts import derive_facts, with_signal_key
from tallystar.operators.gates import validate_new_rows
from tallystar.operators.history import (
    START,
    build_version_timeline,
    with_version_as_of,
)
from tallystar.operators.joins import filter_to_key_range
from tallystar.operators.ledger import validate_transactions
from tallystar.operators.summaries import publish_with_summaries
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize, partitioned_snapshot
from tallystar.sources.warehouse import Draft, Warehouse, open_working_copy

OUTCOMES = ("already_loaded", "rejected", "inserted")


def ledger_incremental_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    thresholds: SignalThresholds = SignalThresholds(),
    bands: ActivityBandThresholds = ActivityBandThresholds(),
    gates: bool = False,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Append new transactions to the warehouse, along with any missing dimension rows.

    ``target`` starts as a zero-copy clone of the tables in ``source``, and only new rows are
    written. Existing summaries are refreshed for days with new facts. The load is atomic and
    idempotent: rerunning after a failure, or with the same ledger, creates no duplicates and does
    not reload voided transactions. With ``gates``, a new row that violates a key, not-null or check
    constraint raises ``DataQualityError``. Returns daily counts of load outcomes and new accounts.
    """
    source_tables = Warehouse(spark, source)
    warehouse = open_working_copy(source_tables, target)
    return append_ledger(
        source_tables["ledger"], warehouse, thresholds, bands, gates, load_ts
    )


def append_ledger(
    ledger: DataFrame,
    warehouse: Warehouse,
    thresholds: SignalThresholds = SignalThresholds(),
    bands: ActivityBandThresholds = ActivityBandThresholds(),
    gates: bool = False,
    load_ts: datetime | None = None,
    fill_calendar: bool = True,
) -> DataFrame:
    """Append and publish an incremental batch of ledger transactions.

    With ``fill_calendar``, days in the batch's range with no transactions also get ``dim_date`` rows.
    """
    is_inserted = F.col("outcome") == "inserted"
    classified = partitioned_snapshot(
        _with_outcome(ledger, warehouse),
        "outcome",
        first_day=F.min("calendar_date"),
        last_day=F.max("calendar_date"),
        # Safe to collect: there are at most 24 steps per calendar day.
        steps=F.to_json(
            F.collect_set(F.when(is_inserted, F.col("step").cast("bigint")))
        ),
    )
    inserted = classified.rows.where(is_inserted)
    active_hours = _steps_to_hours(warehouse.spark, classified.figures["steps"])
    totals = materialize(dimensions.account_totals(inserted))
    existing_accounts = materialize(
        warehouse["dim_account"].join(totals, "account_id", "semi")
    )

    def stage_new_rows(
        spec: model.TableSpec, build: Callable[..., DataFrame], *inputs
    ) -> Draft:
        return warehouse.stage_append(
            spec.name, conform_to_schema(build(*inputs), spec, load_ts)
        )

    signals = warehouse["dim_risk_signal"]
    locations = warehouse["dim_location"]
    account_draft, date_draft, *other_drafts = run_concurrently(
        warehouse.spark,
        [
            partial(
                stage_new_rows,
                model.DIM_ACCOUNT,
                _new_accounts,
                totals,
                existing_accounts,
                warehouse,
                bands,
            ),
            partial(
                stage_new_rows,
                model.DIM_DATE,
                _new_hours,
                active_hours,
                warehouse,
                fill_calendar,
            ),
            partial(
                stage_new_rows,
                model.DIM_RISK_SIGNAL,
                dimensions.missing_risk_signals,
                signals,
            ),
            partial(
                stage_new_rows,
                model.DIM_LOCATION,
                dimensions.missing_unknown_location,
                locations,
            ),
            partial(
                warehouse.stage_append,
                REJECTED,
                _new_rejects(classified.rows, warehouse),
            ),
        ],
    )
    date_range = classified.figures["first_day"], classified.figures["last_day"]
    timeline = build_version_timeline(
        existing_accounts.unionByName(account_draft.rows), *date_range
    )
    star = warehouse.preview(*other_drafts)
    fact_draft = stage_new_rows(
        model.FACT_TRANSACTION, _new_facts, inserted, star, timeline, thresholds
    )
    drafts = [account_draft, date_draft, *other_drafts, fact_draft]
    if gates:
        validate_new_rows(drafts, warehouse)
    # Adding an hour to dim_date also brings that hour's existing facts into the summaries.
    affected_date_keys = active_hours.select("date_key").union(
        date_draft.rows.select("date_key")
    )
    publish_with_summaries(warehouse, drafts, affected_date_keys, load_ts)
    return _daily_outcomes(classified.rows, account_draft.rows)


def _with_outcome(ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    keys = warehouse["fact_transaction"].select("transaction_key")
    keys = keys.union(
        warehouse.get(model.VOIDED_FACTS, keys.schema).select("transaction_key")
    )
    loaded_keys = filter_to_key_range(keys, ledger, "transaction_key").distinct()
    outcome = first_true_name(
        {
            "already_loaded": F.col("is_loaded"),
            "rejected": F.col("reject_reason").isNotNull(),
        },
        otherwise="inserted",
    )
    return (
        validate_transactions(ledger, warehouse["dim_transaction_type"])
        .join(
            loaded_keys.withColumn("is_loaded", F.lit(True)), "transaction_key", "left"
        )
        .withColumns({"outcome": outcome, "calendar_date": step_date()})
        .drop("is_loaded")
    )


def _new_accounts(
    totals: DataFrame,
    known: DataFrame,
    warehouse: Warehouse,
    bands: ActivityBandThresholds,
) -> DataFrame:
    versions = dimensions.build_initial_account_versions(totals, bands, known)
    return dimensions.with_new_account_keys(
        versions, ["account_id"], warehouse["dim_account"]
    )


def _steps_to_hours(spark: SparkSession, steps_json: str) -> DataFrame:
    """Explode a JSON array of steps into rows of ``step``, ``calendar_date`` and ``date_key``."""
    hours = spark.tvf.explode(F.from_json(F.lit(steps_json), "array<bigint>")).toDF(
        "step"
    )
    day = step_date()
    return hours.withColumns(
        {"calendar_date": day, "date_key": date_key(day, step_hour())}
    )


def _new_hours(
    busy_hours: DataFrame, warehouse: Warehouse, fill_calendar: bool
) -> DataFrame:
    active_days = busy_hours.select("calendar_date").distinct()
    days = dimensions.ledger_days(busy_hours) if fill_calendar else active_days
    return dimensions.calendar_hours(days).join(
        warehouse["dim_date"], "date_key", "left_anti"
    )


def _new_rejects(classified: DataFrame, warehouse: Warehouse) -> DataFrame:
    rejects = classified.where(F.col("outcome") == "rejected").drop(
        "outcome", "calendar_date"
    )
    return rejects.join(
        warehouse.get(REJECTED, rejects.schema), "transaction_key", "left_anti"
    )


def _new_facts(
    inserted: DataFrame,
    star: Warehouse,
    timeline: DataFrame,
    thresholds: SignalThresholds,
) -> DataFrame:
    """Build fact rows, resolving account keys with a point-in-time lookup.

    If an account's history has a gap, the nearest version is used to avoid orphaned facts.
    """
    transactions = with_signal_key(inserted, star["dim_risk_signal"], thresholds)
    for side in ("orig", "dest"):
        transactions = with_version_as_of(transactions, timeline, f"{side}_id", side)
        transactions = transactions.withColumn(
            f"{side}_account_key", F.col(side)["account_key"]
        )
    return derive_facts(
        transactions, star["dim_transaction_type"], star["dim_location"]
    )


def _daily_outcomes(classified: DataFrame, new_accounts: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    account_openings = new_accounts.select(F.col(START).alias("calendar_date"))
    return (
        classified.select("calendar_date", outcome, "amount")
        .unionByName(
            account_openings.withColumn("outcome", F.lit("opened")),
            allowMissingColumns=True,
        )
        .groupBy("calendar_date")
        .agg(
            *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
            money_sum("amount", outcome == "inserted").alias("inserted_amount"),
            F.count_if(outcome == "opened").alias("new_accounts"),
        )
    )
