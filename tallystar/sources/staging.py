"""Read staged Parquet files with heterogeneous schemas.

Spark infers a folder's schema from one file, and schema merging cannot distinguish a missing
column from a null value. Files are therefore grouped by schema and each group is read separately.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import SchemaError
from tallystar.session import run_concurrently
from tallystar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileGroup:
    """Files in a staging folder that share the same schema."""

    folder: str
    files: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        escaped_paths = (
            re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in self.files
        )
        try:
            return spark.read.option("basePath", self.folder).parquet(*escaped_paths)
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            name = error.getMessageParameters()["columnName"].strip("`")
            raise SchemaError(
                f"column names collide when case is ignored: {name}"
            ) from None


def file_groups(spark: SparkSession, folder: str) -> list[FileGroup]:
    """Group a folder's Parquet files by schema, reading only their footers on the executors.

    Files that Arrow cannot access fall back to Spark schema inference, at one small job per file.
    """

    def append_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_footer_schema(path: str) -> str | None:
            try:
                schema = pq.read_metadata(
                    quote(re.sub("^s3a:", "s3:", path), "/:@")
                ).schema
            except (OSError, pa.ArrowException):
                return None
            return str(
                [(c.path, c.physical_type, c.logical_type.to_json()) for c in schema]
            )

        for batch in batches:
            schemas = pa.array(
                map(read_footer_schema, batch["path"].to_pylist()), pa.string()
            )
            yield batch.append_column("columns", schemas)

    def infer_schema(file: str) -> str:
        try:
            return FileGroup(folder, (file,)).read(spark).schema.simpleString()
        except SchemaError as error:
            return str(error)

    paths_df = spark.read.format("binaryFile").load(folder).select("path")
    schemas_df = paths_df.mapInArrow(append_schemas, "path string, columns string")
    groups = defaultdict(
        list, schemas_df.groupBy("columns").agg(F.collect_list("path")).collect()
    )
    unresolved = groups.pop(None, [])
    inferred_schemas = run_concurrently(
        spark, (partial(infer_schema, file) for file in unresolved)
    )
    for file, columns in zip(unresolved, inferred_schemas):
        groups[columns].append(file)
    return [
        FileGroup(folder, tuple(sorted(groups[columns]))) for columns in sorted(groups)
    ]


def staged_parts(warehouse: Warehouse, name: str) -> list[DataFrame]:
    """Read a staged table as one DataFrame per distinct file schema."""
    path = None if warehouse.is_published(name) else warehouse.plain_path(name)
    groups = (
        []
        if path is None or path.is_file()
        else file_groups(warehouse.spark, str(path))
    )
    return [group.read(warehouse.spark) for group in groups] or [warehouse[name]]


def union_mixed_schemas(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name for quarantine, casting columns with conflicting types to string."""
    dfs, types = list(dfs), defaultdict(set)
    for name, dtype in (column for df in dfs for column in df.dtypes):
        types[name].add(dtype)
    casts = {
        name: F.col(f"`{name}`").cast("string")
        for name in types
        if len(types[name]) > 1
    }
    aligned = (
        df.withColumns({n: casts[n] for n in df.columns if n in casts}) for df in dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned)
