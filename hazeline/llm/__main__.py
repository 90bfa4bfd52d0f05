"""Run a corpus job by name: ``python -m hazeline.llm JOB --data-dir DIR [--output DIR]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hazeline.llm.jobs import JOBS
from hazeline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, then write its result or show the first rows."""
    jobs = {job.__name__: job for job in JOBS}
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="hazeline.llm",
        description="Preparing text corpora for training, on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data-dir", default=".", help="the folder of input tables (default: .)"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](
        build_session(f"hazeline {args.job}", args.master), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
