"""SCD Type 2 operations for the account dimension: as-of lookup, merge, validation and repair.

Validity intervals include the start date and exclude the end date. An account starts at most one
version per day, so the size of a per-account window is bounded by the number of days.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.flags import is_set
from tallystar.functions.steps import step_date
from tallystar.model import DIM_ACCOUNT, LOAD_TIME, OPEN_END_DATE
from tallystar.operators.conform import load_time
from tallystar.operators.dimensions import with_new_account_keys
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

START = "effective_from_date"
END = "effective_to_date"
PERIOD_COLUMNS = ("period_start", "period_end")

# A change in a tracked column opens a new version (Type 2). Metrics are overwritten (Type 1).
TRACKED_COLUMNS = ("account_class", "activity_band")
METRIC_COLUMNS = (
    "first_seen_step",
    "last_seen_step",
    "total_txn_count",
    "total_txn_amount",
    "sent_txn_count",
    "received_txn_count",
)


def version_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy(START, "account_key")


def latest_version_value(column: str) -> Column:
    """Return an aggregate that selects ``column`` from the latest version, even if it is null."""
    return F.max_by(column, F.struct(START, "account_key"))


def _is_run_start(window: WindowSpec) -> Column:
    """Return true for an account's first row and wherever a tracked column changes."""
    tracked = F.struct(*TRACKED_COLUMNS)
    return ~tracked.eqNullSafe(F.lag(tracked).over(window))


def build_version_timeline(
    dim_account: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Split each account's history into non-overlapping periods with one ``version`` each.

    Stored history may have overlaps or gaps. If several versions are valid in a period, the one
    with the latest start is used. If none is valid, ``is_valid`` is false and the period falls back
    to the most recently started version, or else the earliest one. Only ``start_date`` to
    ``end_date`` is covered, which bounds the periods per account regardless of history length.
    """
    range_start = F.lit(start_date).cast("date")
    range_end = F.lit(end_date).cast("date")
    start = F.col(START)
    end = F.col(END)
    period_start = F.col("period_start")
    versions = dim_account.select(
        "account_id",
        START,
        END,
        F.struct("account_key", *TRACKED_COLUMNS).alias("version"),
    )
    boundaries = (
        versions.select(
            "account_id",
            F.explode(F.array(range_start, start, end)).alias("period_start"),
        )
        .where(period_start.between(range_start, range_end))
        .distinct()
    )
    priority = F.struct(
        ((start <= period_start) & (period_start < end)).alias("is_valid"),
        (start <= period_start).alias("has_started"),
        (-F.abs(F.datediff(period_start, start))).alias("nearness"),
        "version",
    )
    next_start = F.lead(period_start).over(
        Window.partitionBy("account_id").orderBy(period_start)
    )
    return (
        boundaries.join(versions, "account_id")
        .groupBy("account_id", period_start)
        .agg(F.max(priority).alias("winner"))
        .select(
            "account_id",
            period_start,
            F.coalesce(F.date_sub(next_start, 1), range_end).alias("period_end"),
            "winner.is_valid",
            "winner.version",
        )
    )


def is_in_period() -> Column:
    """Return whether ``calendar_date`` falls within a timeline period, including both bounds."""
    return F.col("calendar_date").between(*map(F.col, PERIOD_COLUMNS))


def with_version_as_of(
    df: DataFrame, timeline: DataFrame, account_col: str, output_col: str
) -> DataFrame:
    """Add the account's version as of ``calendar_date`` as struct ``output_col``, null if none."""
    periods = timeline.select("account_id", "version", *PERIOD_COLUMNS).toDF(
        account_col, output_col, *PERIOD_COLUMNS
    )
    return lookup_join(df, periods, account_col, "left", is_in_period()).drop(
        *PERIOD_COLUMNS
    )


def apply_snapshots(
    dim_account: DataFrame, snapshots: DataFrame, load_ts: datetime | None = None
) -> DataFrame:
    """Merge snapshots into the dimension, as if each snapshot date were applied sequentially.

    Each account's existing versions are ordered by date, followed by the snapshots newer than all
    of them. An existing row or a changed snapshot starts a version, and subsequent unchanged
    snapshots only update its metrics. New surrogate keys are assigned in snapshot date order, so
    they do not depend on how the dates were batched.
    """
    is_existing = F.col("account_key").isNotNull()
    as_of = F.col("as_of_date")
    existing = dim_account.withColumns(
        {"as_of_date": F.col(START), "is_current_row": is_set("is_current_row")}
    )
    incoming = snapshots.select(
        "account_id", "as_of_date", *TRACKED_COLUMNS, *METRIC_COLUMNS
    ).distinct()
    account_window = Window.partitionBy("account_id")
    ordered_window = account_window.orderBy(as_of, "account_key")
    full_version_window = (
        Window.partitionBy("account_id", "version_number")
        .orderBy(as_of)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    versions = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .withColumn("head_start", F.max(START).over(account_window))
        .where(
            is_existing | F.col("head_start").isNull() | (as_of > F.col("head_start"))
        )
        .withColumn("begins", is_existing | _is_run_start(ordered_window))
        .withColumn("version_number", F.count_if("begins").over(ordered_window))
        .withColumn(
            "latest", F.last(F.struct(*METRIC_COLUMNS)).over(full_version_window)
        )
        .where("begins")
        .withColumn(
            "closed_on", F.lead(F.when(~is_existing, as_of)).over(ordered_window)
        )
    )

    not_superseded = F.col("closed_on").isNull()
    first_seen = F.when(F.col("version_number") == 1, step_date("first_seen_step"))
    is_unchanged = (
        is_existing
        & not_superseded
        & F.col("latest").eqNullSafe(F.struct(*METRIC_COLUMNS))
    )
    updates = {
        **{name: F.col("latest")[name] for name in METRIC_COLUMNS},
        START: F.coalesce(START, F.least(as_of, first_seen)),
        END: F.coalesce("closed_on", END, F.lit(OPEN_END_DATE)),
        "is_current_row": not_superseded & F.coalesce("is_current_row", F.lit(True)),
        LOAD_TIME: F.when(is_unchanged, F.col(LOAD_TIME)).otherwise(load_time(load_ts)),
    }
    merged = materialize(
        versions.withColumns(updates).select(*DIM_ACCOUNT.columns, as_of)
    )
    new_versions = with_new_account_keys(
        merged.where(~is_existing), ["as_of_date", "account_id"], dim_account
    )
    return (
        merged.where(is_existing).unionByName(new_versions).select(*DIM_ACCOUNT.columns)
    )


def count_history_violations(dim_account: DataFrame) -> DataFrame:
    """Count each account's versions, current rows, empty intervals, overlaps and gaps."""
    start = F.col(START)
    is_nonempty = F.col(END) > F.col(START)
    preceding_window = version_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        dim_account.withColumn(
            "covered_until",
            F.max(F.when(is_nonempty, F.col(END))).over(preceding_window),
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(is_set("is_current_row")).alias("current_rows"),
            F.count_if(~is_nonempty).alias("empty_intervals"),
            F.count_if(is_nonempty & (start < F.col("covered_until"))).alias(
                "overlap_count"
            ),
            F.count_if(is_nonempty & (start > F.col("covered_until"))).alias(
                "gap_count"
            ),
        )
    )


def repair_history(dim_account: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge consecutive versions with equal tracked values and make the intervals contiguous.

    Returns the repaired dimension, with ``merged_versions`` and ``was_changed``, and a mapping from
    ``dropped_account_key`` to ``surviving_account_key``. The last version of each run is kept.
    """
    ordered_window = version_window()
    full_run_window = (
        Window.partitionBy("account_id", "run")
        .orderBy(START, "account_key")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    runs = (
        dim_account.withColumn("begins", _is_run_start(ordered_window))
        .withColumn("run", F.count_if("begins").over(ordered_window))
        .withColumns(
            {
                "run_start": F.first(START).over(full_run_window),
                "surviving_account_key": F.last("account_key").over(full_run_window),
                "merged_versions": F.count("*").over(full_run_window),
            }
        )
    )
    is_survivor = F.col("account_key") == F.col("surviving_account_key")
    end = F.coalesce("next_start", F.lit(OPEN_END_DATE))
    is_last = F.col("next_start").isNull()
    was_changed = (
        (F.col("merged_versions") > 1)
        | (F.col(END) != end)
        | (is_set("is_current_row") != is_last)
    )
    repaired = (
        runs.where(is_survivor)
        .withColumn("next_start", F.lead("run_start").over(ordered_window))
        .withColumn("was_changed", was_changed)
        .withColumns({START: F.col("run_start"), END: end, "is_current_row": is_last})
        .select(*DIM_ACCOUNT.columns, "merged_versions", "was_changed")
    )
    key_map = runs.where(~is_survivor).select(
        F.col("account_key").alias("dropped_account_key"), "surviving_account_key"
    )
    return repaired, key_map
