"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from changescore.plans import deployment
from changescore.plans.catalog import Job, all_jobs, jobs_in
from changescore.session import build_session
from changescore.workspace import own_work_folders


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then save or show its result."""
    options = vars(build_parser().parse_args(argv))
    job, result_dir, num_rows = (
        options.pop(name) for name in ("run", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changescore").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"changescore {job.__name__}"
    )
    with own_work_folders(spark):
        result = job(spark, **options)
        if result is not None and result_dir:
            result.write.parquet(result_dir)
        elif result is not None:
            result.printSchema()
            result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="changescore",
        description="Change history, churn scoring and monitoring on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs_in(deployment) | all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(run=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--result-dir", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _instant,
}


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add options for scalar and list-of-scalar job parameters. Others keep their defaults."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        param_type = parameter.annotation
        if get_origin(param_type) is UnionType:
            param_type = get_args(param_type)[0]
        is_list = get_origin(param_type) in (Collection, Sequence)
        converter = _ARGUMENT_PARSERS.get(
            get_args(param_type)[0] if is_list else param_type
        )
        if param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif converter and parameter.default is parameter.empty:
            subparser.add_argument(flag, type=converter, required=True)
        elif converter:
            subparser.add_argument(
                flag,
                type=converter,
                nargs="+" if is_list else None,
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )
