"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException

from earshot.jobs import JOBS, Job
from earshot.operators.constraints import ConstraintError
from earshot.plans.scripts import ScriptError
from earshot.session import get_session, temporary_scratch
from earshot.sources.store import MissingTableError, Store
from earshot.sources.tables import SchemaError

_OPTIONAL_TYPES = {
    "str | None": str,
    "int | None": int,
    "datetime | None": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run one job and show or save its result. Return exit code 1 on invalid input."""
    args = _build_parser(jobs).parse_args(argv)
    job_kwargs = {
        param.name: _get_option_value(args, param)
        for param in _get_job_parameters(args.job)
    }
    spark = get_session(f"earshot {args.job.__name__}")
    store = Store(spark, args.source)
    try:
        with temporary_scratch(spark):
            result = args.job(
                spark, store if store.version else args.source, **job_kwargs
            )
            if args.save:
                result.write.parquet(args.save)
            else:
                result.show(args.show, truncate=60)
    except (
        AnalysisException,
        ConstraintError,
        MissingTableError,
        SchemaError,
        ScriptError,
    ) as error:
        print(f"earshot: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "earshot", description="Voice-assistant analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder of a delivery or of a store")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="or print these"
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
    return parser


def _get_job_parameters(job: Callable, skipped: int = 2) -> list[inspect.Parameter]:
    """Return a job's parameters, omitting the first `skipped` (by default, the session and source)."""
    return list(inspect.signature(job).parameters.values())[skipped:]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Add a CLI option, inferring its type from the default. A dataclass expands to one option per field."""
    default = param.default
    if dataclasses.is_dataclass(default):
        for field in _get_job_parameters(type(default), skipped=0):
            _add_option(parser, field)
        return
    if default is None:
        argument_kwargs = {"type": _OPTIONAL_TYPES[param.annotation]}
    elif isinstance(default, bool):
        argument_kwargs = {"action": "store_true"}
    elif isinstance(default, tuple):
        argument_kwargs = {"nargs": "+"}
    elif isinstance(default, date):
        argument_kwargs = {"type": type(default).fromisoformat}
    else:
        argument_kwargs = {"type": type(default)}
    flag = f"--{param.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **argument_kwargs
    )


def _get_option_value(args: argparse.Namespace, param: inspect.Parameter) -> Any:
    if dataclasses.is_dataclass(param.default):
        cls = type(param.default)
        return cls(
            **{
                field.name: _get_option_value(args, field)
                for field in _get_job_parameters(cls, skipped=0)
            }
        )
    value = getattr(args, param.name)
    return tuple(value) if isinstance(param.default, tuple) else value
