"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pandas as pd

from tallyhouse.jobs import JOBS, Job, requires_store
from tallyhouse.session import build_session

# Parsers for --set values, keyed by the type annotation of the job parameter.
_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(map(len, JOBS))
        for name, job in JOBS.items():
            print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
        return
    job = JOBS[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, parameter in _configurable_parameters(job).items():
            print(f"  --set '{name}={parameter.default}'")
        return
    try:
        job_kwargs = _build_job_arguments(job, args.set, args.store)
    except ValueError as error:
        parser.error(str(error))
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.explain:
        result_df.explain("formatted")
    if args.output:
        result_df.write.parquet(args.output)
    elif not args.explain:
        result_df.show()


def _configurable_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.annotation in _OPTION_PARSERS
    }


def _build_job_arguments(
    job: Job, overrides: Sequence[str], store: str | None
) -> dict[str, object]:
    if store and not requires_store(job):
        raise ValueError(f"{job.__name__} keeps no tables, so it takes no --store")
    job_kwargs: dict[str, object] = {"store": store} if store else {}
    parameters = _configurable_parameters(job)
    for name, _, raw_value in (override.partition("=") for override in overrides):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(parameters) or 'none'}"
            )
        job_kwargs[name] = _OPTION_PARSERS[parameters[name].annotation](raw_value)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Analytics jobs for an online shop's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show a job's rules and the defaults of its parameters"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument(
            "job", choices=JOBS, metavar="JOB", help="a name from the list"
        )
    run_parser.add_argument(
        "data_dir", help="the folder that holds the input tables, each as NAME.parquet"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as year=1998 or gap=45min",
    )
    run_parser.add_argument(
        "--store",
        help="the folder for the job's tables and progress; give it again to resume",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--explain", action="store_true", help="print the plan of the result"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser
