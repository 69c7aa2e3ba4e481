"""Run a report or job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tillbook.jobs import JOBS
from tillbook.operators.profiles import ProfileRules
from tillbook.session import build_session
from tillbook.sources.validation import InvalidInput
from tillbook.storage.folders import Folder

# Converters for parameters whose types have no native JSON representation.
_CONVERTERS = {
    "rules": lambda fields: ProfileRules(**fields),
    "cutoff": date.fromisoformat,
}


def _parameter(text: str) -> tuple[str, object]:
    name, separator, raw_value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        value = json.loads(raw_value, parse_float=Decimal)
    except json.JSONDecodeError:
        value = raw_value
    try:
        return name, _CONVERTERS[name](value) if name in _CONVERTERS else value
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{name}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs with a line on each")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="a name from the list")
    run_parser.add_argument(
        "--input", required=True, help="folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--output",
        help="folder to store results in; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def run_job(
    spark: SparkSession,
    job: Callable,
    input_dir: str,
    output_dir: str | None,
    parameters: dict,
) -> None:
    """Run ``job``. If it does not write its own output, publish the result as Parquet to ``<output_dir>/<job>``."""
    if output_dir is None:
        job(spark, input_dir, **parameters).show()
    elif "output" in inspect.signature(job).parameters:
        job(spark, input_dir, output_dir, **parameters).show()
    else:
        (Folder(spark, output_dir) / job.__name__).publish(
            job(spark, input_dir, **parameters).write.parquet
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exit with status 2 for invalid arguments and 1 for invalid input tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; see 'tillbook list'")
    job, parameters = JOBS[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.input, **parameters)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    try:
        run_job(build_session(args.master), job, args.input, args.output, parameters)
    except InvalidInput as error:
        parser.exit(
            1, "".join(f"invalid input: {problem}\n" for problem in error.problems)
        )
