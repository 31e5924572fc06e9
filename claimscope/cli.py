"""Command-line interface for claims jobs and named queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimscope.jobs import (
    JobResult,
    audit,
    features,
    flagging,
    intake,
    streams,
    training,
)
from claimscope.jobs.commands import add_job, run_job, summary
from claimscope.plans.catalog import named_queries
from claimscope.sources.tables import write_claims


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None = None,
    show: int = 20,
) -> JobResult:
    """Run a named query on a data folder; write its result as Parquet or show its first rows."""
    if name not in named_queries():
        raise ValueError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    result = named_queries()[name](spark, data_dir)
    if output:
        return JobResult(write_claims(result, output), {"output": output})
    result.show(show, truncate=80)
    return JobResult(result)


JOBS = (
    intake.ingest,
    intake.anonymise,
    intake.clean,
    intake.clean_deliveries,
    features.explore,
    features.build_features,
    features.build_profiles,
    training.train,
    training.train_from_exports,
    training.compare_variants,
    training.check_model,
    training.score,
    training.screen,
    training.release,
    training.retrain,
    training.retrain_with_feedback,
    training.activate,
    audit.audit,
    flagging.flag_saves,
    flagging.compact_flags,
    flagging.queue,
    flagging.triage,
    flagging.record_decisions,
    flagging.collect_false_alarms,
    flagging.export_extensions,
    streams.stream_clean,
    streams.stream_flags,
    streams.stream_counts,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job in `JOBS` and one to list named queries."""
    parser = argparse.ArgumentParser(
        prog="claimscope", description="Audit insurance claims on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        add_job(subparsers, job)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 1 for a failed check and 2 for invalid input."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    if job is None:
        for name, query_fn in named_queries().items():
            print(f"{name:32}{summary(query_fn)}")
        return 0
    return run_job(parser, job, args)
