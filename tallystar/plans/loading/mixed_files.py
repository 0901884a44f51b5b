"""Load a table from a folder of Parquet files with mixed schemas."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SchemaError, SettingsError
from tallystar.model import FACT_TRANSACTION, TABLES
from tallystar.operators.conform import (
    conform_to_schema,
    has_cast_error,
    lower_case_names,
    require_columns,
)
from tallystar.operators.joins import lookup_join
from tallystar.operators.summaries import publish_with_summaries
from tallystar.sources.literals import literal_rows, empty_dataframe
from tallystar.sources.staging import file_groups
from tallystar.sources.warehouse import open_target

REJECTED_FILES = "refused_files"


def load_stage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = FACT_TRANSACTION.name,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Overwrite a table with the Parquet files in ``source``, matching each file's columns by name.

    A missing column takes its default, or null if it is optional. An entire file is rejected if it
    lacks any other column, has case-insensitive duplicate column names, or contains a value that
    cannot be cast. The remaining files still load, and rejection reasons are written to
    ``refused_files``. Returns the loaded table.
    """
    if table not in TABLES:
        raise SettingsError(f"{table} is not a table of the warehouse")
    spec = TABLES[table]
    warehouse = open_target(spark, target)
    # The file path is a URI in which "+" is literal; escape it so it is not decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    dfs, schema_errors = [], []
    for group in file_groups(spark, source):
        try:
            df = lower_case_names(group.read(spark).withColumn("_file", file_name))
            require_columns(df, spec)
            dfs.append(df)
        except SchemaError as error:
            schema_errors.append(("\0".join(group.files), str(error)))

    rejected_groups = literal_rows(spark, schema_errors, "files string, reason string")
    cast_rejects = (
        df.where(has_cast_error(df, spec))
        .select("_file", F.lit("a value does not fit"))
        .distinct()
        for df in dfs
    )
    schema_rejects = rejected_groups.select(
        F.explode(F.split("files", "\0")).alias("file_name"), "reason"
    )
    rejected_files = warehouse.stage(
        REJECTED_FILES, reduce(DataFrame.union, cast_rejects, schema_rejects)
    )

    def conform_accepted_rows(df: DataFrame) -> DataFrame:
        conformed = conform_to_schema(
            df.where(~has_cast_error(df, spec)), spec, load_ts, keep=["_file"]
        )
        return lookup_join(
            conformed, rejected_files.rows.toDF("_file", "_"), "_file", "anti"
        ).drop("_file")

    accepted = reduce(
        DataFrame.union,
        map(conform_accepted_rows, dfs),
        empty_dataframe(spark, spec.schema),
    )
    publish_with_summaries(
        warehouse, [warehouse.stage(table, accepted), rejected_files], load_ts=load_ts
    )
    return warehouse[table]
