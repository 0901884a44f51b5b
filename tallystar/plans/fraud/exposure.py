"""Fraud exposure by sender activity band, time and location, plus amount drift detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import count_sum, high_precision_percent, money_sum
from tallystar.functions.flags import is_set
from tallystar.functions.steps import HOURS_PER_DAY, day_of_week
from tallystar.operators.facts import aggregate_facts, with_calendar_date
from tallystar.operators.history import build_version_timeline, with_version_as_of
from tallystar.operators.joins import lookup_join
from tallystar.operators.ledger import deduplicate_transactions
from tallystar.operators.ordering import order_statistics
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse

GEO_LEVELS = ["CITY", "REGION", "COUNTRY", "TOTAL"]
DRIFT_BINS = 10


def band_fraud_exposure_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Compute fraud exposure by the sender's activity band as of the transaction date.

    ``miskeyed_count`` counts facts referencing an account version other than the one valid on
    that date.
    """
    tables = Warehouse(spark, source)
    dim_date = tables["dim_date"]
    dim_account = tables["dim_account"]
    date_range = dim_date.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    timeline = build_version_timeline(dim_account, *date_range).where("is_valid")
    dated_facts = with_calendar_date(tables["fact_transaction"], dim_date)
    sender_key = F.col("orig_account_key").alias("account_key")
    account_ids = dim_account.select("account_key", "account_id")
    daily_totals = aggregate_facts(dated_facts, sender_key, "calendar_date").join(
        account_ids, "account_key"
    )
    is_key_mismatch = F.col("account_key") != F.col("valid.account_key")
    return (
        with_version_as_of(daily_totals, timeline, "account_id", "valid")
        .where(F.col("valid").isNotNull())
        .groupBy(F.col("valid.activity_band").alias("activity_band"))
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("facts").alias("transaction_count"),
            count_sum("facts", is_key_mismatch).alias("miskeyed_count"),
            F.sum("frauds").alias("fraud_txn_count"),
            high_precision_percent(F.sum("frauds"), F.sum("facts")).alias(
                "fraud_rate_pct"
            ),
        )
    )


def fraud_time_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transactions, alerts and fraud for all 168 hours of the week, including empty ones.

    Weekday and hour are derived from ``calendar_datetime`` because the date parts stored in
    ``dim_date`` can be wrong.
    """
    tables = Warehouse(spark, source)
    timestamp = F.col("calendar_datetime")
    is_fraud = is_set("is_fraud")
    date_parts = tables["dim_date"].select(
        "date_key",
        day_of_week(timestamp.cast("date")).alias("day_of_week"),
        F.hour(timestamp).alias("hour_of_day"),
    )
    measures = {
        "transaction_count": F.count("*"),
        "alert_count": F.count_if(F.col("signal_count") >= 1),
        "fraud_count": F.count_if(is_fraud),
        "fraud_amount": money_sum("transaction_amount", is_fraud),
    }
    group_cols = ["day_of_week", "hour_of_day"]
    hourly_totals = (
        tables["fact_transaction"]
        .join(date_parts, "date_key")
        .join(tables["dim_risk_signal"], "risk_signal_key")
        .groupBy(*group_cols)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    time_spine = spark.range(7 * HOURS_PER_DAY, numPartitions=1).select(
        (F.floor(F.col("id") / HOURS_PER_DAY) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % HOURS_PER_DAY).cast("int").alias("hour_of_day"),
    )
    return time_spine.join(hourly_totals, group_cols, "left").select(
        *group_cols,
        *(F.zeroifnull(name).alias(name) for name in measures),
        high_precision_percent("fraud_count", "transaction_count").alias(
            "fraud_rate_pct"
        ),
    )


def location_fraud_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up volume, distinct senders and fraud by city, region and country, with a grand total.

    Facts are pre-aggregated by sender and location before the rollup expands each row.
    """
    tables = Warehouse(spark, source)
    geo_cols = ["country_code", "region_name", "city_name"]
    measures = {
        "transaction_count": F.sum("facts"),
        "total_amount": money_sum("amount"),
        "senders": F.count_distinct("orig_account_key"),
        "fraud_count": F.sum("frauds"),
        "fraud_rate_pct": high_precision_percent(F.sum("frauds"), F.sum("facts")),
    }
    return (
        aggregate_facts(tables["fact_transaction"], "location_key", "orig_account_key")
        .join(tables["dim_location"], "location_key", "left")
        .rollup(*map(F.col, geo_cols))
        .agg(
            F.lit(GEO_LEVELS)[F.bit_count(F.grouping_id())].alias("geo_level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .where(F.col("transaction_count") > 0)
        .select("geo_level", *geo_cols, *measures)
    )


def amount_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the population stability index (PSI) of ledger versus warehouse amounts, by type.

    Bin edges are the exact deciles of the warehouse amounts. Additive smoothing of 0.5 per bin
    keeps the PSI finite when a bin is empty. By convention, a PSI above 0.25 means thresholds
    should be reviewed.
    """
    tables = Warehouse(spark, source)
    types = tables["dim_transaction_type"].select("transaction_type_key", "type_code")
    baseline = tables["fact_transaction"].join(types, "transaction_type_key")
    feed = deduplicate_transactions(
        tables["ledger"].join(types, "type_code", "left_semi"), "type_code", "amount"
    )
    histogram = materialize(
        baseline.select("type_code", "transaction_amount", F.lit(False))
        .union(feed.select("type_code", "amount", F.lit(True)))
        .toDF("type_code", "value", "is_feed")
        .where(F.col("value") >= 0)
        .groupBy("type_code", "value")
        .agg(
            F.count_if(~F.col("is_feed")).alias("weight"),
            F.count_if("is_feed").alias("fed"),
        )
    )

    def decile_ranks(row_count: Column) -> list[Column]:
        return [
            F.ceil(row_count * decile / DRIFT_BINS) for decile in range(1, DRIFT_BINS)
        ]

    def bin_proportions(count_col: str) -> Column:
        bin_counts = (
            count_sum(count_col, F.col("bin") == index) for index in range(DRIFT_BINS)
        )
        return F.array(
            *((n + 0.5) / (F.sum(count_col) + DRIFT_BINS / 2) for n in bin_counts)
        )

    bin_edges = order_statistics(
        histogram.where(F.col("weight") > 0), ["type_code"], decile_ranks
    )
    psi_terms = F.zip_with(
        "now",
        "then",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        lookup_join(histogram, bin_edges, "type_code")
        .withColumn(
            "bin", F.size(F.filter("picked", lambda edge: edge < F.col("value")))
        )
        .groupBy("type_code")
        .agg(
            F.sum("weight").alias("baseline_rows"),
            F.sum("fed").alias("feed_rows"),
            bin_proportions("weight").alias("then"),
            bin_proportions("fed").alias("now"),
        )
        .where(F.col("feed_rows") > 0)
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .drop("then", "now")
    )
