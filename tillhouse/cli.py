"""Run a job, or a SQL statement over the warehouse, from the command line."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import open_warehouse
from tillhouse.registry import discover_jobs, get_job_summary
from tillhouse.session import get_session
from tillhouse.sources.flat_files import write_csv
from tillhouse.sources.store import Store


class UsageError(Exception):
    """Raised when a command specifies an unknown job or invalid arguments."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UsageError, FileNotFoundError) as error:
        parser.error(str(error))


def _list(options: Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:33}{get_job_summary(job)}")


def _run(options: Namespace) -> None:
    job = discover_jobs().get(options.job)
    job_kwargs = dict(options.set)
    if job is None:
        raise UsageError(f"no job is called {options.job}; `list` shows them all")
    if options.output:
        job_kwargs["output_dir"] = options.output
    try:
        inspect.signature(job).bind(None, options.data_dir, **job_kwargs)
    except TypeError as error:
        raise UsageError(f"{options.job} {error}") from error
    _output_result(
        job(_get_or_create_session(options), options.data_dir, **job_kwargs), options
    )


def _sql(options: Namespace) -> None:
    spark = _get_or_create_session(options)
    open_warehouse(spark, options.data_dir).create_views()
    _output_result(spark.sql(options.statement), options)


def _compact(options: Namespace) -> None:
    store = Store(_get_or_create_session(options), options.output_dir)
    if not store.tables():
        raise UsageError(f"no tables are published in {store.root}")
    store.compact()
    for directory in store.superseded():
        print(directory)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.csv:
        write_csv(result, options.csv)
    elif options.parquet:
        result.write.parquet(options.parquet)
    else:
        result.show(options.rows, truncate=False)


def _get_or_create_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_session(options.master)


def _build_parser() -> ArgumentParser:
    spark_parser = ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    output_parser = ArgumentParser(add_help=False, parents=[spark_parser])
    output_group = output_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--rows", type=int, default=40, help="print this many result rows"
    )
    output_group.add_argument(
        "--csv", metavar="DIR", help="write the result to a new CSV folder"
    )
    output_group.add_argument("--parquet", metavar="DIR", help="the same, as Parquet")

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="show the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", metavar="DIR", help="where the job publishes its tables"
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_setting,
        action="append",
        default=[],
        help="a further argument of the job, as JSON or plain text",
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the warehouse's tables"
    )
    sql_parser.set_defaults(command=_sql)
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("statement")

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[spark_parser],
        help="merge the small files that appends leave, and print the folders no longer in use",
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument("output_dir")
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
