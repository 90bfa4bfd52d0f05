"""Run a job by name: ``python -m hazeline JOB [--data-dir DIR] [--work-dir DIR]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hazeline import plans, streaming
from hazeline.session import build_session

# CLI options forwarded to the jobs that accept them.
_JOB_OPTIONS = {
    "work_dir": "where stores, models and reports are kept; without it nothing outlives the run",
    "store_dir": "the observation store, if it is not in the working folder",
    "model_dir": "the saved model, if it is not in the working folder",
    "csv_dir": "CSV files to load, in folders named station_id=<id>",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages whose signature starts with ``spark, data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                leading_params = list(inspect.signature(function).parameters)[:2]
                if is_public and leading_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="hazeline",
        description="Air-quality analytics and forecasting on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data-dir", default=".", help="the folder of input tables (default: .)"
    )
    for name, help_text in _JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now().replace(minute=0, second=0, microsecond=0),
        help="the time of the run on the network's clock (default: the current hour)",
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, then write its result or show the first rows."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    for name in _JOB_OPTIONS:
        if getattr(args, name) and name not in job_params:
            parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    options = {
        name: getattr(args, name)
        for name in (*_JOB_OPTIONS, "now")
        if name in job_params
    }

    result = job(
        build_session(f"hazeline {args.job}", args.master), args.data_dir, **options
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
