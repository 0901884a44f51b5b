"""Conform staged data to a warehouse table's schema, matching columns by name."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tallystar.errors import SchemaError
from tallystar.functions.flags import any_of
from tallystar.functions.steps import timestamp_ntz_literal
from tallystar.model import LOAD_TIME, TableSpec


def load_time(load_ts: datetime | None = None) -> Column:
    """Return ``load_ts`` as a column, defaulting to the current timestamp at write time."""
    return F.localtimestamp() if load_ts is None else timestamp_ntz_literal(load_ts)


def lower_case_names(staged: DataFrame) -> DataFrame:
    names = [name.lower() for name in staged.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(
            f"column names collide when case is ignored: {', '.join(duplicates)}"
        )
    return staged if names == staged.columns else staged.toDF(*names)


def missing_columns(staged: DataFrame, spec: TableSpec) -> list[str]:
    return [
        name
        for name in spec.required
        if name not in staged.columns and not spec.default(name)
    ]


def require_columns(staged: DataFrame, spec: TableSpec) -> None:
    if missing := missing_columns(staged, spec):
        raise SchemaError(f"{spec.name} needs the columns {', '.join(missing)}")


def conform_to_schema(
    staged: DataFrame,
    spec: TableSpec,
    load_ts: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, then the columns of ``spec`` in order, cast to their types.

    Columns are matched by name, case-insensitively, and extra columns are dropped. A missing column
    gets its default, or null if it is optional; otherwise ``SchemaError`` is raised. Explicit nulls
    are preserved. Money is rounded half up to cents, and nonzero flags become true. An invalid or
    lossy cast fails the job at execution time, regardless of ANSI mode.
    """
    staged = lower_case_names(staged)
    require_columns(staged, spec)
    source_types = _get_column_types(staged)

    def conform_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            default = F.expr(spec.default(name) or "NULL")
            return (load_time(load_ts) if name == LOAD_TIME else default).cast(
                target_type
            )
        if source_types[name] == target_type:
            return F.col(name)
        message = F.lit(
            f"a value of {spec.name}.{name} does not fit {target_type.simpleString()}"
        )
        is_valid = ~_is_lossy_cast(name, source_types[name], target_type)
        return F.when(is_valid, F.col(name).try_cast(target_type)).otherwise(
            F.raise_error(message)
        )

    return staged.select(
        *keep, *(conform_column(*item).alias(item[0]) for item in spec.columns.items())
    )


def conform_all(
    dfs: Iterable[DataFrame],
    spec: TableSpec,
    load_ts: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform each DataFrame to ``spec`` and union the results. Input schemas may differ."""
    return reduce(
        DataFrame.union, (conform_to_schema(df, spec, load_ts, keep) for df in dfs)
    )


def split_invalid_rows(
    dfs: Iterable[DataFrame], spec: TableSpec
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Lowercase column names and split each DataFrame into valid rows and rows with cast errors."""
    dfs = list(map(lower_case_names, dfs))
    return (
        [df.where(~has_cast_error(df, spec)) for df in dfs],
        [df.where(has_cast_error(df, spec)) for df in dfs],
    )


def has_cast_error(staged: DataFrame, spec: TableSpec) -> Column:
    """Flag rows on which ``conform_to_schema`` would fail. Column names must be lowercase."""
    source_types = _get_column_types(staged)
    return any_of(
        _is_lossy_cast(name, source_types[name], target_type)
        for name, target_type in spec.columns.items()
        if source_types.get(name, target_type) != target_type
    )


def _get_column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def _is_lossy_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = F.col(name)
    is_lossy = value.try_cast(target_type).isNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_lossy = is_lossy | (value % 1 != 0)
    return value.isNotNull() & is_lossy
