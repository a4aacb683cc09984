"""Command-line interface: ``list`` the jobs, or ``run`` one on a directory of tables."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.catalog import get_all_jobs
from modelward.sources.sinks import write_table
from modelward.sources.tables import InputError
from modelward.workspace import scratch_scope


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run the CLI and return its exit code. ``jobs`` defaults to all jobs in the catalog."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(prog="modelward", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run_parser = subparsers.add_parser(
        "run", help="run one job and print the start of its result as JSON"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's artefacts and the table JOB_result"
    )
    run_parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to print"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as k=5 or model_dir=out/model",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("modelward").setLevel(logging.INFO)
    job, job_kwargs = jobs[args.job], dict(args.set)
    param_names = list(inspect.signature(job).parameters)[2:]
    if unknown_params := job_kwargs.keys() - param_names:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown_params))}")
    if "output_dir" in param_names:
        job_kwargs.setdefault("output_dir", args.output)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    try:
        with scratch_scope():
            _deliver(job(spark, args.data_dir, **job_kwargs), args)
    except InputError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    return 0


def _deliver(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df = write_table(result_df, f"{args.output}/{args.job}_result")
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for (line,) in result_df.select(json_col).take(args.rows):
        print(line)


def _parse_setting(argument: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = argument.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
