"""Expose jobs as CLI subcommands, mapping parameters to arguments and printing reports as JSON."""

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from claimscope.jobs import JobResult
from claimscope.session import build_session


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def add_job(subparsers, job: Callable[..., JobResult]) -> None:
    """Add a subcommand with an option for each keyword-only parameter of the job."""
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=summary(job),
        description=inspect.getdoc(job),
    )
    subparser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(name)
        elif isinstance(default, bool):
            subparser.add_argument(option, action="store_true")
        elif default is None:
            subparser.add_argument(option)
        else:
            subparser.add_argument(
                option, type=type(default), default=default, help=f"({default})"
            )


def run_job(
    parser: argparse.ArgumentParser, job: Callable[..., JobResult], job_kwargs: dict
) -> int:
    """Run a job and print its report. The exit code is 1 for a failed check, 2 for invalid input."""
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **job_kwargs)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if result.report:
        print(json.dumps(result.report, indent=2, default=str))
    return 0 if result.ok else 1
