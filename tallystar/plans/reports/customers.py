"""Customer reports: cohort retention, activity band transitions and daily balances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.functions.accounts import explode_transaction_sides, is_merchant
from tallystar.functions.decimals import money_sum, percent, divide_and_round
from tallystar.functions.steps import step_date
from tallystar.model import MONEY
from tallystar.operators.history import START, version_window
from tallystar.operators.ledger import deduplicate_transactions, filter_money_movements
from tallystar.sources.warehouse import Warehouse


def payer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report weekly payer retention and amount paid, with cohorts by week of first payment."""
    day = step_date()
    week_start = F.date_sub(day, F.weekday(day)).alias("week")
    payments = filter_money_movements(Warehouse(spark, source)["ledger"], "PAYMENT")
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # Every member pays in the cohort's first week, so the maximum payer count is the cohort size.
    cohort_size = F.max("active_payers").over(Window.partitionBy("cohort_week"))
    return (
        deduplicate_transactions(payments, "orig_id", week_start, "amount")
        .groupBy("orig_id", "week")
        .agg(money_sum("amount").alias("paid_amount"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("orig_id")))
        .groupBy("cohort_week", weeks_since)
        .agg(
            F.count("*").alias("active_payers"),
            money_sum("paid_amount").alias("paid_amount"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_payers",
            "paid_amount",
            percent("active_payers", "cohort_size").alias("retention_pct"),
        )
    )


def activity_band_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count activity band transitions per month, with the previous version's average duration."""
    previous_version = F.lag(F.struct(START, "activity_band")).over(version_window())
    from_band = F.col("earlier.activity_band")
    to_band = F.col("activity_band")
    days_before = F.sum(F.datediff(START, F.col("earlier")[START]))
    return (
        Warehouse(spark, source)["dim_account"]
        .withColumn("earlier", previous_version)
        .where(F.col("earlier").isNotNull() & ~from_band.eqNullSafe(to_band))
        .groupBy(
            F.trunc(START, "month").alias("month_start"),
            from_band.alias("from_band"),
            to_band.alias("to_band"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("account_id").alias("accounts"),
            divide_and_round(days_before, F.count("*"), DecimalType(12, 2)).alias(
                "avg_days_before"
            ),
        )
    )


def average_daily_balances(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's average, minimum and closing end-of-day balance.

    Balances carry forward through the ledger's last day. Each is weighted by the days it is in
    effect, so inactive days need no rows. Duplicate deliveries cannot change a day's last balance,
    so the ledger is not deduplicated first.
    """
    ledger = Warehouse(spark, source)["ledger"]
    sides = explode_transaction_sides(
        account_id=("orig_id", "dest_id"), balance=("orig_after", "dest_after")
    )
    latest_record = F.max(F.struct("step", "transaction_key", "is_receiver", "balance"))
    end_date_exclusive = ledger.agg(F.date_add(F.max(step_date()), 1)).scalar()
    next_day = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    weighted_sum = F.sum(F.col("balance") * F.col("days"))
    return (
        ledger.select("step", "transaction_key", sides)
        .where(~is_merchant("account_id") & F.col("balance").isNotNull())
        .groupBy("account_id", step_date().alias("day"))
        .agg(latest_record["balance"].alias("balance"))
        .withColumn("next_day", next_day)
        .withColumn(
            "days", F.datediff(F.coalesce("next_day", end_date_exclusive), "day")
        )
        .groupBy("account_id")
        .agg(
            F.sum("days").alias("day_count"),
            divide_and_round(weighted_sum, F.sum("days"), MONEY).alias(
                "avg_daily_balance"
            ),
            F.min("balance").alias("min_daily_balance"),
            F.max(F.when(F.col("next_day").isNull(), F.col("balance"))).alias(
                "closing_balance"
            ),
        )
    )
