"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dialyield.jobs import JOBS
from dialyield.settings import Settings
from dialyield.sources.outputs import Outputs
from dialyield.sources.scratch import scratch_scope

_COMMON_PARAMETERS = ("spark", "source", "output", "settings")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
            for parameter, default in _get_job_parameters(job).items():
                print(f"    {parameter} = {default}")
        return

    job = JOBS[args.job]
    try:
        job_kwargs = _parse_job_kwargs(job, args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dialyield").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"dialyield {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with scratch_scope(spark):
        result_df = job(spark, args.input, **job_kwargs)
        if args.save:
            result_df = Outputs(spark, args.output).replace(
                f"results/{args.job}", result_df
            )
        result_df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dialyield", description="Outbound call-centre analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs and their parameters")
    run = subparsers.add_parser("run", help="run a job and print its first rows")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument("--output", help="folder for the tables that are stored")
    run.add_argument(
        "--save", action="store_true", help="store the result in OUTPUT/results/JOB"
    )
    run.add_argument(
        "--settings", type=Path, help="TOML file that overrides the default settings"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, written as in TOML: as_of=2026-01-31",
    )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    return {
        name: p.default
        for name, p in parameters.items()
        if name not in _COMMON_PARAMETERS
    }


def _parse_job_kwargs(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, Any]:
    job_kwargs = tomllib.loads("\n".join(args.set))
    unknown_params = sorted(job_kwargs.keys() - _get_job_parameters(job).keys())
    if unknown_params:
        raise ValueError(f"{args.job} has no parameters {unknown_params}")
    writes_tables = "output" in inspect.signature(job).parameters
    if (writes_tables or args.save) and not args.output:
        raise ValueError(f"{args.job} needs --output to store its tables")
    if writes_tables:
        job_kwargs["output"] = args.output
    if args.settings:
        overrides = tomllib.loads(args.settings.read_text("utf-8"))
        job_kwargs["settings"] = Settings.from_dict(overrides)
    return job_kwargs
