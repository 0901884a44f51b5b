"""Slowly changing dimension (SCD Type 2) maintenance for the account dimension."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.accounts import explode_transaction_sides, side_name
from tallystar.operators import history
from tallystar.operators.facts import get_partition_days
from tallystar.operators.joins import lookup_join
from tallystar.operators.summaries import publish_with_summaries
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse, open_for_rewrite, open_target

FACTS = "fact_transaction"
VERSION_COLUMNS = (
    "account_id",
    history.START,
    history.END,
    "is_current_row",
    "account_key",
    *history.TRACKED_COLUMNS,
)


def account_history_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Merge dated snapshots into the account dimension as SCD Type 2 history.

    A class or band change expires the account's latest version and inserts a new one; metrics are
    updated in place. Snapshots that are not newer than the latest version are ignored, so the
    merge is idempotent. All snapshot dates are applied at once unless ``as_of`` selects one. The
    existing dimension is read from ``target`` if present there. Returns all versions.
    """
    tables = Warehouse(spark, source)
    warehouse = open_target(spark, target)
    dim_account = (warehouse if "dim_account" in warehouse else tables)["dim_account"]
    snapshots = tables["account_snapshots"]
    if as_of is not None:
        snapshots = snapshots.where(F.col("as_of_date") == as_of)
    versions = history.apply_snapshots(dim_account, snapshots, load_ts)
    staged_dim = warehouse.stage("dim_account", versions)
    warehouse.publish(staged_dim)
    return staged_dim.rows.select(*VERSION_COLUMNS, *history.METRIC_COLUMNS)


def account_history_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite ``dim_account`` to fix redundant versions, gaps, overlaps and current-row flags.

    The ``account_key_map`` table maps each dropped key to its surviving key. Returns each
    surviving version with the number of versions merged into it and whether it changed.
    """
    tables = Warehouse(spark, source)
    warehouse = open_for_rewrite(tables, target, "dim_account")
    versions, key_map = history.repair_history(tables["dim_account"])
    staged_dim, staged_map = warehouse.stage_all(
        {"dim_account": versions, "account_key_map": key_map}
    )
    audit_columns = ("merged_versions", "was_changed")
    publish_with_summaries(warehouse, [staged_dim.hiding(*audit_columns), staged_map])
    return staged_dim.rows.select(*VERSION_COLUMNS, "total_txn_count", *audit_columns)


def fact_account_rekey(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite the fact table's account keys to reference the version valid on the transaction date.

    A key is left unchanged if it is unknown, the fact has no date, or the account has no valid
    version. Only days with changed keys are rewritten. Returns one row per changed key.
    """
    tables = Warehouse(spark, source)
    warehouse = open_for_rewrite(tables, target, FACTS)
    dim_account = tables["dim_account"]
    warehouse.adopt(tables, [FACTS])
    dates = tables["dim_date"].select("date_key", "calendar_date")
    date_range = dates.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    periods = history.build_version_timeline(dim_account, *date_range).where("is_valid")
    key_map = materialize(
        lookup_join(
            dim_account.select("account_key", "account_id"), periods, "account_id"
        )
        .select(
            "account_key",
            F.col("version.account_key").alias("valid_key"),
            *history.PERIOD_COLUMNS,
        )
        .where(F.col("account_key") != F.col("valid_key"))
    )

    def with_valid_keys(facts: DataFrame) -> DataFrame:
        df = facts.join(dates, "date_key", "left")
        for side in ("orig", "dest"):
            key_col = f"{side}_account_key"
            stored_col = f"{side}_stored"
            valid_col = f"{side}_valid"
            lookup = key_map.toDF(key_col, valid_col, *history.PERIOD_COLUMNS)
            df = lookup_join(df, lookup, key_col, "left", history.is_in_period()).drop(
                *history.PERIOD_COLUMNS
            )
            previous_key = F.when(F.col(valid_col).isNotNull(), F.col(key_col))
            df = df.withColumns(
                {stored_col: previous_key, key_col: F.coalesce(valid_col, key_col)}
            )
        return df.select(*facts.columns, "calendar_date", "orig_stored", "dest_stored")

    is_rekeyed = F.isnotnull("orig_stored") | F.isnotnull("dest_stored")
    affected_dates = materialize(
        with_valid_keys(tables[FACTS]).where(is_rekeyed).select("date_key").distinct()
    )
    affected_files = warehouse.files(FACTS).around(get_partition_days(affected_dates))
    rekeyed = warehouse.stage_instead(
        FACTS, affected_files, with_valid_keys(affected_files.read(spark))
    )
    publish_with_summaries(warehouse, [rekeyed], affected_dates)

    side_columns = {
        "stored_account_key": ("orig_stored", "dest_stored"),
        "valid_account_key": ("orig_account_key", "dest_account_key"),
    }
    return (
        rekeyed.rows.select(
            "transaction_key",
            "calendar_date",
            explode_transaction_sides(**side_columns),
        )
        .where(F.col("stored_account_key").isNotNull())
        .select(
            "transaction_key", "calendar_date", side_name().alias("side"), *side_columns
        )
    )
