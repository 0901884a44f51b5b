"""Helpers for flag columns, which are 0/1 in legacy tables and boolean once loaded."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_set(flag: str) -> Column:
    """Return true if the flag is 1 or true, and false for anything else, including null."""
    return F.col(flag).cast("int").eqNullSafe(1)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an integer ``isin`` as a single SQL expression to avoid one JVM call per value."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum(
        (null_as_false(condition).cast("int") for condition in conditions), F.lit(0)
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = F.concat_ws(",", *(F.when(cond, name) for name, cond in conditions.items()))
    return F.nullif(names, F.lit(""))


def first_true_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    return F.coalesce(
        *(F.when(cond, name) for name, cond in conditions.items()), F.lit(otherwise)
    )
