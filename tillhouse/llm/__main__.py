"""Run a corpus job on a directory of tables and write the result to a new Parquet directory."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm.jobs import JOBS
from tillhouse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    jobs[args.job](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
