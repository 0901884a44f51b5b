"""Command-line interface with one subcommand per job and one option per job setting."""

import argparse
import dataclasses
import inspect
import os
import sys
import typing
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from tallystar.errors import TallystarError
from tallystar.jobs import JOBS, Job, get_job_summary
from tallystar.plans.loading.mixed_files import load_stage
from tallystar.session import build_session
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.warehouse import Warehouse, write_parquet

PATH_OPTIONS = {
    "source": "folder of the input tables",
    "target": "warehouse folder to write to",
}
PREVIEW_ROWS = 50
COMMANDS = JOBS | {"load_stage": load_stage}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, returning 1 on a ``TallystarError`` such as a failed quality gate.

    Exits before starting Spark if a required argument is missing.
    """
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(f"tallystar {options.command}")
    try:
        if options.command in COMMANDS:
            _run_job(spark, COMMANDS[options.command], options)
        elif options.command == "compact":
            Warehouse(spark, options.target).compact(options.table)
        else:
            print(*Warehouse(spark, options.target).unused_folders(), sep="\n")
    except TallystarError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, job: Job, options: argparse.Namespace) -> None:
    job_kwargs = {}
    for name, param_type in _get_job_parameters(job).items():
        if dataclasses.is_dataclass(param_type):
            job_kwargs[name] = param_type(
                *(getattr(options, f.name) for f in dataclasses.fields(param_type))
            )
        else:
            job_kwargs[name] = getattr(options, name)
    with scratch_scope():
        result_df = job(spark, **job_kwargs)
        if options.output:
            write_metrics = write_parquet(result_df, options.output)
            print(f"wrote {write_metrics['rows']} rows to {options.output}")
        else:
            result_df.show(PREVIEW_ROWS, truncate=40)


def _get_job_parameters(job: Job) -> dict[str, type]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.annotation
        for name, parameter in parameters.items()
        if name != "spark"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallystar", description="A payments and fraud warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for param_name, param_type in _get_job_parameters(job).items():
            if param_name in PATH_OPTIONS:
                _add_path_argument(job_parser, param_name)
            elif dataclasses.is_dataclass(param_type):
                for field in dataclasses.fields(param_type):
                    _add_job_argument(job_parser, field.name, field.type, field.default)
            else:
                _add_job_argument(
                    job_parser, param_name, param_type, job.__kwdefaults__[param_name]
                )
        job_parser.add_argument(
            "--output", help="new folder for the whole result; default: a preview"
        )
    compact_parser = subparsers.add_parser(
        "compact", help="Rewrite a table that appends have scattered."
    )
    compact_parser.add_argument("table")
    _add_path_argument(compact_parser, "target")
    unused_folders_parser = subparsers.add_parser(
        "unused_folders", help="List the folders that no table uses."
    )
    _add_path_argument(unused_folders_parser, "target")
    return parser


def _add_path_argument(parser: argparse.ArgumentParser, name: str) -> None:
    env_var = f"TALLYSTAR_{name.upper()}"
    env_default = os.environ.get(env_var)
    help_text = f"{PATH_OPTIONS[name]}; default: ${env_var}"
    parser.add_argument(
        f"--{name}", default=env_default, required=not env_default, help=help_text
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if kind is bool:
        action = argparse.BooleanOptionalAction
        parser.add_argument(flag, action=action, default=default, help=help_text)
        return
    kind = next(iter(typing.get_args(kind)), kind)
    parser.add_argument(
        flag, type=partial(_parse, kind), default=default, help=help_text
    )


def _parse(kind: type, text: str) -> object:
    try:
        return kind.fromisoformat(text) if kind in (date, datetime) else kind(text)
    except (ArithmeticError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a valid {kind.__name__}"
        ) from error
