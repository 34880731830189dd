"""Run batch jobs, streaming queries and warehouse SQL from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import learning, plans
from feedworks.plans.build import row_counts
from feedworks.session import build_session, object_store_settings
from feedworks.sources.publications import unused_publications
from feedworks.sources.scratch import materialize, scratch_scope
from feedworks.sources.warehouse import Warehouse
from feedworks.streaming import backfills
from feedworks.streaming.live import QUERIES, follow
from feedworks.streaming.sink import abandoned_folders

# A job that returns one of these columns is a data quality check. Any false value fails it.
_CHECK_RESULT_COLUMNS = ("passed", "balanced")
# Optional in the Python API but required in the CLI, where the output tables would otherwise be
# deleted with the run's scratch directories.
_DESTINATION_PARAMS = ("warehouse", "location")


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions taking ``(spark, source, ...)``, by default in all job modules."""
    modules = modules or [
        backfills,
        *(
            importlib.import_module(module_info.name)
            for package in (plans, learning)
            for module_info in pkgutil.iter_modules(
                package.__path__, f"{package.__name__}."
            )
        ),
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _add_job_command(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    """Register a job as a subcommand, with an option for each parameter after ``spark``."""
    description = inspect.getdoc(job)
    summary = description.split("\n")[0].replace("%", "%%")
    job_parser = subparsers.add_parser(name, help=summary, description=description)
    job_parser.set_defaults(run=job)
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = (get_args(hints[parameter.name]) or [hints[parameter.name]])[0]
        if arg_type is bool:
            job_parser.add_argument(flag, action="store_true")
        elif (
            parameter.default is parameter.empty
            or parameter.name in _DESTINATION_PARAMS
        ):
            is_uri = parameter.name in ("source", *_DESTINATION_PARAMS)
            job_parser.add_argument(
                flag, type=arg_type, required=True, metavar="URI" if is_uri else None
            )
        else:
            default = parameter.default
            job_parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _sql(
    spark: SparkSession, warehouse: str, query: str, bind: list[tuple[str, str]]
) -> DataFrame:
    return Warehouse(spark, warehouse).sql(query, **dict(bind))


def _follow(spark: SparkSession, **options) -> None:
    follow(spark, **options).awaitTermination()


def _tables(spark: SparkSession, warehouse: str) -> DataFrame:
    store = Warehouse(spark, warehouse)
    table_names = store.snapshot().names()
    if not table_names:
        raise FileNotFoundError(f"the warehouse at {warehouse} has no tables")
    return row_counts(store, sorted(table_names))


def _unused(
    spark: SparkSession, warehouse: str | None = None, publications: str | None = None
) -> None:
    if warehouse:
        store = Warehouse(spark, warehouse)
        folders = store.unused_folders() + abandoned_folders(store)
    else:
        folders = unused_publications(spark, publications)
    for folder in folders:
        print(folder)


def _build_parser(module: ModuleType | None) -> argparse.ArgumentParser:
    name, description = (
        (module.__package__, module.__doc__) if module else ("feedworks", __doc__)
    )
    parser = argparse.ArgumentParser(prog=name, description=description)
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    parser.add_argument(
        "--output", metavar="URI", help="also save the result as a Parquet folder"
    )
    parser.add_argument(
        "--s3-endpoint", metavar="URL", help="of an S3-compatible object store"
    )
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    if module is None:
        _add_tool_commands(subparsers, assignment_kwargs)
    for name, job in sorted(
        (discover_jobs(module) if module else discover_jobs()).items()
    ):
        _add_job_command(subparsers, name, job)
    return parser


def _add_tool_commands(subparsers, assignment_kwargs: dict) -> None:
    sql_parser = subparsers.add_parser("sql", help="Query the tables of a warehouse.")
    sql_parser.set_defaults(run=_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--warehouse", required=True, metavar="URI")
    sql_parser.add_argument(
        "--bind", help="the value of a :NAME marker", **assignment_kwargs
    )

    follow_parser = subparsers.add_parser(
        "follow", help="Run a streaming query on files as they arrive."
    )
    follow_parser.set_defaults(run=_follow)
    follow_parser.add_argument("query", choices=QUERIES)
    follow_parser.add_argument("--inbox", required=True, metavar="URI")
    follow_parser.add_argument("--warehouse", required=True, metavar="URI")
    follow_parser.add_argument(
        "--source", metavar="URI", help="of raw_customers, if not the warehouse"
    )
    follow_parser.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and end'
    )
    follow_parser.add_argument(
        "--restart", action="store_true", help="begin afresh and replace its tables"
    )

    tables_parser = subparsers.add_parser(
        "tables", help="List the stored tables with their row counts."
    )
    tables_parser.set_defaults(run=_tables)
    tables_parser.add_argument("--warehouse", required=True, metavar="URI")

    unused_parser = subparsers.add_parser(
        "unused", help="List the folders that no table or feed uses any more."
    )
    unused_parser.set_defaults(run=_unused)
    location_group = unused_parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--warehouse", metavar="URI")
    location_group.add_argument(
        "--publications", metavar="URI", help="where feeds are published"
    )


def _output_result(result: DataFrame, num_rows: int, output: str | None) -> bool:
    """Print the result and optionally write it as Parquet. Return False if a check failed."""
    check_cols = [
        F.col(name) for name in _CHECK_RESULT_COLUMNS if name in result.columns
    ]
    if output:
        result.write.parquet(output)
        result = result.sparkSession.read.parquet(output)
    elif check_cols:
        result = materialize(result)
    result.show(num_rows, truncate=60)
    return all(result.filter(~check_col).isEmpty() for check_col in check_cols)


def main(argv: Sequence[str] | None = None, module: ModuleType | None = None) -> int:
    """Run the CLI and return its exit code.

    The code is 0 on success, 1 if a check failed, and 2 if a path is missing or already exists.
    If ``module`` is given, only its jobs are available as subcommands.
    """
    options = vars(_build_parser(module).parse_args(argv))
    handler, num_rows, output = (
        options.pop(name) for name in ("run", "show", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedworks").setLevel(logging.INFO)
    endpoint = options.pop("s3_endpoint")
    settings = dict(options.pop("conf"))
    spark = build_session(
        settings=(object_store_settings(endpoint) if endpoint else {}) | settings
    )
    try:
        with scratch_scope(spark):
            result = handler(spark, **options)
            return (
                0 if result is None or _output_result(result, num_rows, output) else 1
            )
    except (FileNotFoundError, FileExistsError) as error:
        print(f"feedworks: {error}", file=sys.stderr)
        return 2
