"""Job registry."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallystar import streaming
from tallystar.plans import (
    estimates,
    fraud,
    learning,
    loading,
    migration,
    modelling,
    network,
    quality,
    reports,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    migration,
    loading,
    modelling,
    quality,
    reports,
    fraud,
    network,
    estimates,
    learning,
    streaming,
)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default settings, or None if unavailable."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
