"""Data quality metrics for the transaction fact table and the ledger feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, NumericType

from tallystar.functions.decimals import count_sum
from tallystar.functions.steps import delivery_delay_hours, step_date
from tallystar.model import BIGINT, FACT_TRANSACTION, FLAG
from tallystar.sources.literals import literal_rows
from tallystar.sources.warehouse import Warehouse

PROFILE_VALUE_TYPE = DecimalType(26, 6)


def numeric_profile(df: DataFrame) -> DataFrame:
    """Compute exact counts, minimum and maximum of every numeric column from a single histogram.

    Values are unpivoted into one slot column per data type. Only distinct values are cast to the
    common decimal type, which is far slower to hash than the stored types.
    """
    integral_types = (BooleanType, IntegralType)
    dtypes = {
        field.name: (
            BIGINT if isinstance(field.dataType, integral_types) else field.dataType
        )
        for field in df.schema
        if isinstance(field.dataType, (BooleanType, NumericType))
    }
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    stack_args = []
    for index, (name, dtype) in enumerate(dtypes.items()):
        stack_args.append(F.lit(index))
        stack_args += [
            (F.col(name) if slot == dtype else F.lit(None)).cast(slot) for slot in slots
        ]

    value = F.coalesce(
        *(F.col(slot).cast(PROFILE_VALUE_TYPE) for slot in slots.values())
    )
    histogram = (
        df.select(
            F.stack(F.lit(len(dtypes)), *stack_args).alias("position", *slots.values())
        )
        .groupBy("position", *slots.values())
        .agg(F.count("*").alias("weight"))
        .select("position", value.alias("value"), "weight")
    )
    all_positions = literal_rows(
        df.sparkSession, [(index,) for index in range(len(dtypes))], "position int"
    )
    names = F.lit([name.lower() for name in dtypes])
    value = F.col("value")
    return (
        histogram.unionByName(all_positions, allowMissingColumns=True)
        .groupBy(names[F.col("position")].alias("column_name"))
        .agg(
            count_sum("weight").alias("row_count"),
            count_sum("weight", value.isNull()).alias("null_count"),
            count_sum("weight", value == 0).alias("zero_count"),
            count_sum("weight", value < 0).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def fact_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return null, zero, negative and distinct counts, min and max of each numeric fact column.

    Flags are treated as numbers, so the profile is the same before and after a migration.
    """
    return numeric_profile(Warehouse(spark, source)["fact_transaction"])


def fact_daily_checksums(spark: SparkSession, source: str) -> DataFrame:
    """Compute a checksum of each day's facts, to compare two copies without transferring rows.

    Each row is serialized as its values joined by "|", with flags as 0 or 1, nulls as empty strings
    and the load time excluded. The checksum sums the first 60 bits of each row's MD5, so it is
    order-independent but sensitive to duplicates, and any SQL engine can compute it. ``day_key``
    is the date key without its hour.
    """

    def serialize_column(name: str) -> Column:
        is_flag = FACT_TRANSACTION.attributes[name] == FLAG
        value = F.col(name).cast(FLAG).cast("int") if is_flag else F.col(name)
        return F.coalesce(value.cast("string"), F.lit(""))

    digest = F.md5(
        F.concat_ws("|", *map(serialize_column, FACT_TRANSACTION.attributes))
    )
    row_hash = F.conv(F.substring(digest, 1, 15), 16, 10).cast(DecimalType(28, 0))
    return (
        Warehouse(spark, source)["fact_transaction"]
        .groupBy(F.expr("date_key div 100").alias("day_key"))
        .agg(F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum"))
    )


def feed_lateness_report(
    spark: SparkSession, source: str, *, late_hours: int = 24
) -> DataFrame:
    """Report duplicate, early and late ledger deliveries per day, with the p99 delivery delay.

    Delays are whole hours, so the exact percentile is computed from a small histogram per day.
    """
    delay = F.col("delay")
    transactions = F.col("transactions")
    by_delay = Window.partitionBy("calendar_date").orderBy(delay)
    whole_day = by_delay.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum(transactions).over(by_delay)
    total = F.sum(transactions).over(whole_day)
    return (
        Warehouse(spark, source)["ledger"]
        .withColumns({"calendar_date": step_date(), "delay": delivery_delay_hours()})
        .groupBy("transaction_key", "calendar_date", delay)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("calendar_date", delay)
        .agg(
            F.sum("deliveries").alias("deliveries"), F.count("*").alias("transactions")
        )
        .withColumn("reaches_p99", cumulative * 100 >= total * 99)
        .groupBy("calendar_date")
        .agg(
            F.sum("deliveries").alias("delivered_rows"),
            F.sum(transactions).alias("transactions"),
            count_sum(transactions, delay < 0).alias("early_count"),
            count_sum(transactions, delay >= late_hours).alias("late_count"),
            F.min(F.when(F.col("reaches_p99"), delay)).alias("p99_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
    )
