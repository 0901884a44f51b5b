"""Helpers for collecting results and comparing them against DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.jobs import Job, get_equivalent_sql


def query(source_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def bag(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    return Counter(
        tuple(
            round(row[c], 9) if isinstance(row[c], float) else row[c]
            for c in columns or row
        )
        for row in records(result)
    )


def assert_rows(result: DataFrame, columns: str, expected: list[tuple]) -> None:
    assert bag(result, *columns.split()) == Counter(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Job, source_dir: str | Path
) -> None:
    """Assert that the result matches the job's equivalent SQL.

    Only the columns the SQL returns are compared, which excludes keys, sizes and load times.
    """
    expected = query(source_dir, get_equivalent_sql(job))
    actual_rows = bag(result, *expected.column_names)
    expected_rows = bag(expected)
    surplus = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (
        not surplus and not missing
    ), f"{expected.column_names}\n{surplus=}\n{missing=}"
