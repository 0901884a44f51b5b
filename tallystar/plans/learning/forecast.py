"""Seven-day revenue forecast per merchant."""

from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import money_sum
from tallystar.functions.steps import step_date
from tallystar.model import MONEY_TOTAL
from tallystar.operators.ledger import (
    deduplicate_transactions,
    filter_merchant_payments,
)
from tallystar.sources.scratch import snapshot
from tallystar.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7


def merchant_revenue_forecast(
    spark: SparkSession, source: str, *, first_day: date = date(2024, 4, 24)
) -> DataFrame:
    """Forecast seven days of merchant revenue from ``first_day``, with actual and prior-week values.

    The model is fitted on all earlier days. The forecast is the merchant's median deseasonalised
    daily revenue, counting inactive days as zero, times a weekday factor shared by all merchants.
    The factors use payment counts rather than amounts, so both terms are robust to outlier payments.
    """
    payments = filter_merchant_payments(Warehouse(spark, source)["ledger"])
    # Days are offsets from the first forecast day. The date range bounds each merchant's series.
    day = F.col("day")
    offset = F.datediff(step_date(), F.lit(first_day))
    daily_totals = snapshot(
        deduplicate_transactions(payments, "merchant_id", offset.alias("day"), "amount")
        .where(day < DAYS_PER_WEEK)
        .groupBy("merchant_id", day)
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("revenue"))
    )
    payment_counts = (
        daily_totals.rows.where(day < 0).groupBy(day).agg(F.sum("payments")).collect()
    )
    factors = F.lit(_weekday_factors(dict(payment_counts)))

    def revenue_on(day_offset: Column) -> Column:
        return F.zeroifnull(F.try_element_at("revenue", day_offset)).cast(MONEY_TOTAL)

    def deseasonalized_revenue(day_offset: Column) -> Column:
        return (
            revenue_on(day_offset).cast("double")
            / factors[F.pmod(day_offset, F.lit(DAYS_PER_WEEK))]
        )

    active_days = F.filter(F.map_keys("revenue"), lambda day_offset: day_offset < 0)
    return (
        daily_totals.rows.groupBy("merchant_id")
        .agg(
            F.min(day).alias("first_seen"),
            F.map_from_entries(F.collect_list(F.struct(day, "revenue"))).alias(
                "revenue"
            ),
        )
        .where(F.col("first_seen") < 0)
        .withColumn(
            "history", F.sort_array(F.transform(active_days, deseasonalized_revenue))
        )
        .withColumn("typical", _median(F.col("history"), -F.col("first_seen")))
        .withColumn("day", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .select(
            "merchant_id",
            F.date_add(F.lit(first_day), day).alias("calendar_date"),
            revenue_on(day).alias("actual_revenue"),
            revenue_on(day - DAYS_PER_WEEK).alias("naive_revenue"),
            (F.col("typical") * factors[day]).alias("forecast_revenue"),
        )
    )


def _weekday_factors(payments_by_day: dict[int, int]) -> list[float]:
    """Return each weekday's median payment count divided by the overall median, or 1 if unseen."""
    overall_median = median(payments_by_day.values() or [1])
    return [
        median(
            [n for day, n in payments_by_day.items() if day % DAYS_PER_WEEK == weekday]
            or [overall_median]
        )
        / overall_median
        for weekday in range(DAYS_PER_WEEK)
    ]


def _median(sorted_values: Column, size: Column) -> Column:
    """Return the median of an ascending array left-padded with zeros to ``size`` elements."""
    zero_count = size - F.size(sorted_values)
    middle_indices = (F.shiftright(size - 1, 1), F.shiftright(size, 1))
    return (
        sum(F.zeroifnull(F.get(sorted_values, i - zero_count)) for i in middle_indices)
        / 2
    )
