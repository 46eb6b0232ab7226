"""CLI: ``python -m ledgerspark.llm <job> <data_dir> <output>``."""

import argparse
import inspect

from ledgerspark.catalog import get_job_summary
from ledgerspark.llm import jobs
from ledgerspark.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="ledgerspark.llm", description="Run a corpus job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if inspect.getfullargspec(job).args == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=get_job_summary(job), description=inspect.getdoc(job)
            )
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir", help="the folder of the corpus tables")
            subparser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
    args = parser.parse_args()
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
