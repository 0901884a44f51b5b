"""Small DataFrames built from literals, without starting Python workers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from a DDL schema and a few rows, such as one per table in a run."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema_ddl}>>"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame, which the optimizer prunes from any plan that uses it."""
    nulls = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*nulls).limit(0)
