"""Revenue reports per merchant. Account versions are aggregated by merchant ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.decimals import high_precision_percent, money_sum, percent
from tallystar.model import MONEY_TOTAL
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import running_totals
from tallystar.operators.summaries import revenue_by_merchant_version
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse


def _revenue_per_merchant(warehouse: Warehouse, **periods: Column) -> DataFrame:
    versions = revenue_by_merchant_version(
        warehouse["fact_transaction"],
        warehouse,
        [period.alias(name) for name, period in periods.items()],
        money_sum("transaction_amount").alias("revenue"),
    )
    return versions.groupBy("merchant_id", *periods).agg(
        money_sum("revenue").alias("revenue")
    )


def merchant_rolling_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return each merchant's daily revenue, rolling 7-day revenue and week-over-week change.

    Gaps in a merchant's active date range are zero-filled, so each window is seven calendar days.
    """
    day = F.col("calendar_date")
    by_day = Window.partitionBy("merchant_id").orderBy(day)
    days_to_next = F.coalesce(F.datediff(F.lead(day).over(by_day), day), F.lit(1))
    revenue = (
        F.when(F.col("offset") == 0, F.col("revenue")).otherwise(0).cast(MONEY_TOTAL)
    )
    daily = (
        _revenue_per_merchant(Warehouse(spark, source), calendar_date=day)
        .withColumn("days", days_to_next)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select(
            "merchant_id",
            F.date_add(day, "offset").alias("calendar_date"),
            revenue.alias("daily_revenue"),
        )
    )

    def sum_week_ending(days_ago: int) -> Column:
        week_window = by_day.rowsBetween(-days_ago - 6, -days_ago)
        return F.zeroifnull(F.sum("daily_revenue").over(week_window)).cast(MONEY_TOTAL)

    previous = F.col("previous_7d")
    change_pct = percent(F.col("revenue_7d") - previous, previous, MONEY_TOTAL)
    rolling = daily.withColumns(
        {"revenue_7d": sum_week_ending(0), "previous_7d": sum_week_ending(7)}
    )
    return rolling.withColumn("change_pct", F.when(previous > 0, change_pct))


def top_merchants_by_month(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """Return each month's top merchants by revenue, with their share and previous month's rank.

    The previous rank can fall outside the top N, so every distinct revenue of every month is
    ranked, using partitioned running totals. Ties share a rank and are all kept.
    """
    month = F.trunc("calendar_date", "month")
    monthly = materialize(
        _revenue_per_merchant(Warehouse(spark, source), month_start=month)
    )
    tie_count = F.col("tied")
    ranks = running_totals(
        monthly.groupBy("month_start", "revenue").agg(
            F.count("*").alias("tied"), money_sum("revenue").alias("tied_revenue")
        ),
        order=[F.desc("revenue")],
        totals={"merchants": tie_count, "earned": F.col("tied_revenue")},
        within=["month_start"],
    ).select(
        "month_start",
        "revenue",
        (F.col("merchants") - tie_count + 1).alias("revenue_rank"),
        percent("revenue", "earned_overall", MONEY_TOTAL).alias("share_pct"),
    )
    join_keys = ["month_start", "revenue"]
    top_merchants = lookup_join(
        monthly, ranks.where(F.col("revenue_rank") <= top), join_keys
    )
    previous_ranks = lookup_join(monthly, ranks, join_keys).select(
        F.add_months("month_start", 1).alias("month_start"),
        "merchant_id",
        F.col("revenue_rank").alias("previous_rank"),
    )
    return top_merchants.join(previous_ranks, ["month_start", "merchant_id"], "left")


def merchant_revenue_concentration(
    spark: SparkSession, source: str, *, class_a_pct: int = 80, class_b_pct: int = 95
) -> DataFrame:
    """Rank merchants with positive revenue, highest first, with cumulative share and ABC class.

    A merchant is in class A if those ranked above it account for less than ``class_a_pct`` of
    total revenue, in class B if they account for less than ``class_b_pct``, and otherwise in C.
    """
    revenue = F.col("revenue")
    ranked = running_totals(
        _revenue_per_merchant(Warehouse(spark, source)).where(revenue > 0),
        order=[revenue.desc(), "merchant_id"],
        totals={"revenue_position": F.lit(1), "earned": revenue},
    )
    preceding_revenue_x100 = (F.col("earned") - revenue) * 100
    total = F.col("earned_overall")
    return ranked.select(
        "merchant_id",
        "revenue",
        "revenue_position",
        high_precision_percent("earned", total).alias("cumulative_pct"),
        F.when(preceding_revenue_x100 < total * class_a_pct, "A")
        .when(preceding_revenue_x100 < total * class_b_pct, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )
