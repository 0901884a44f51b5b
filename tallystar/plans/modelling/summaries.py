"""Full builds and incremental refresh of the two summary fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import first_true_name
from tallystar.functions.steps import timestamp_ntz_literal
from tallystar.model import (
    FACT_DAILY_ACTIVITY,
    FACT_MERCHANT_REVENUE,
    LOAD_TIME,
    TableSpec,
)
from tallystar.operators.conform import conform_to_schema
from tallystar.operators.facts import with_calendar_date
from tallystar.operators.summaries import (
    DAY_KEY,
    SUMMARY_PARTITION_LAYOUT,
    daily_activity,
    hours_to_refresh,
    stage_refresh,
    summary_table,
)
from tallystar.sources.warehouse import Warehouse, open_target

REFRESH_WATERMARK = "daily_activity_refreshed_until"


def _write_summary(
    tables: Warehouse, warehouse: Warehouse, spec: TableSpec, load_ts: datetime | None
) -> DataFrame:
    summary = warehouse.stage(spec.name, summary_table(tables, spec, load_ts))
    warehouse.publish(summary)
    return summary.rows.drop(LOAD_TIME)


def daily_financial_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Write and return volume, exact median, account counts and fraud metrics by day and type."""
    tables = Warehouse(spark, source)
    warehouse = open_target(spark, target)
    return _write_summary(tables, warehouse, FACT_DAILY_ACTIVITY, load_ts)


def merchant_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Write and return revenue, ticket sizes and payer counts by day and merchant."""
    tables = Warehouse(spark, source)
    warehouse = open_target(spark, target)
    return _write_summary(tables, warehouse, FACT_MERCHANT_REVENUE, load_ts)


def daily_activity_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_cutoff: datetime = datetime(2024, 2, 15),
    load_ts: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the daily summary for the days affected by newly loaded facts.

    Late-arriving facts cause their transaction date to be recomputed. Each run saves the latest
    load time as the watermark for the next. The first run starts at ``first_cutoff``; if ``target``
    has no summary yet, it is initialised from the facts loaded before the cutoff. Returns each
    summary row marked as KEPT, UPDATED or INSERTED by this run.
    """
    spec = FACT_DAILY_ACTIVITY
    tables = Warehouse(spark, source)
    warehouse = open_target(spark, target)
    watermark = datetime.fromisoformat(
        warehouse.progress.get(REFRESH_WATERMARK, first_cutoff.isoformat())
    )
    facts = tables["fact_transaction"]
    is_new = F.col(LOAD_TIME) >= timestamp_ntz_literal(watermark)
    if spec.name not in warehouse:
        initial_summary = conform_to_schema(
            daily_activity(facts.where(~is_new), tables), spec, load_ts
        )
        warehouse.publish(
            warehouse.stage(spec.name, initial_summary, layout=SUMMARY_PARTITION_LAYOUT)
        )

    previous_summary = warehouse[spec.name].select(
        *spec.key, F.col("transaction_count").alias("counted")
    )
    latest_load_ts = facts.where(is_new).agg(F.max(LOAD_TIME)).first()[0] or watermark
    hours = hours_to_refresh(facts.where(is_new), tables["dim_date"])
    warehouse.publish(
        stage_refresh(tables, warehouse, spec, hours, load_ts),
        progress={REFRESH_WATERMARK: latest_load_ts.isoformat()},
    )

    previous_count = F.col("counted")
    action = first_true_name(
        {
            "INSERTED": previous_count.isNull(),
            "KEPT": previous_count == F.col("transaction_count"),
        },
        "UPDATED",
    )
    refreshed = warehouse[spec.name].join(previous_summary, list(spec.key), "left")
    dated_summary = with_calendar_date(
        refreshed.withColumnRenamed(DAY_KEY, "date_key"), tables["dim_date"]
    )
    return dated_summary.select(
        "calendar_date",
        "transaction_type_key",
        action.alias("refresh_action"),
        "transaction_count",
        "total_amount",
        "median_amount",
        "distinct_orig_accounts",
    )
