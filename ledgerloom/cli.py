"""Command-line interface for listing and running queries and jobs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import ledgerloom
from ledgerloom.catalog import BATCH_JOBS, JOBS, QUERIES, STREAMING_JOBS
from ledgerloom.session import local_session
from ledgerloom.sources.csv_files import write_csv
from ledgerloom.sources.outputs import Output

_EXTRA_INPUTS = ("ledger", "budgets", "accounts")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(_format_catalog())
        return
    if args.name not in QUERIES | JOBS:
        parser.error(
            f"there is no query or job called {args.name}; see 'ledgerloom list'"
        )
    if args.name in JOBS and not args.output:
        parser.error(f"{args.name} writes files and needs --output")
    parameters = inspect.signature((QUERIES | JOBS)[args.name]).parameters
    for name in _get_extra_input_dirs(args).keys() - parameters.keys():
        parser.error(f"{args.name} takes no --{name.removesuffix('_dir')}; use --input")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    _run(_get_spark_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=ledgerloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query and job with its purpose")
    run_parser = subparsers.add_parser("run", help="run one query or job")
    run_parser.add_argument("name", help="a name from 'ledgerloom list'")
    run_parser.add_argument(
        "--input", required=True, help="the folder with the input tables or files"
    )
    for name in _EXTRA_INPUTS:
        run_parser.add_argument(
            f"--{name}", help=f"the folder with the {name}, if that is not --input"
        )
    run_parser.add_argument(
        "--output", help="the folder to write to; without it a query shows some rows"
    )
    run_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="of a query's result",
    )
    return parser


def _format_catalog() -> str:
    sections = {
        "Batch jobs": BATCH_JOBS,
        "Streaming jobs": STREAMING_JOBS,
        "Queries": QUERIES,
    }
    lines = []
    for title, functions in sections.items():
        lines.append(f"{title}\n")
        lines += [
            f"  {name}: {func.__doc__.splitlines()[0]}\n"
            for name, func in functions.items()
        ]
    return "".join(lines).replace("``", "")


def _get_spark_session() -> SparkSession:
    """Return the active or spark-submit session, falling back to a local session."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if is_spark_submit or SparkSession.getActiveSession():
        return SparkSession.builder.getOrCreate()
    return local_session()


def _get_extra_input_dirs(args: argparse.Namespace) -> dict[str, str]:
    return {
        f"{name}_dir": path for name in _EXTRA_INPUTS if (path := getattr(args, name))
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.name in JOBS:
        JOBS[args.name](spark, args.input, args.output, **_get_extra_input_dirs(args))
        return
    result_df = QUERIES[args.name](spark, args.input, **_get_extra_input_dirs(args))
    if not args.output:
        result_df.show()
        return
    output = Output(spark, args.output)
    writers = {
        "parquet": result_df.write.parquet,
        "csv": lambda path: write_csv(result_df, path),
    }
    output.publish(writers[args.format])
    print(output.folder())
