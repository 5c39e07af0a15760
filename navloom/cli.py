"""Command-line interface with subcommands for running jobs and querying their results."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navloom.analytics.scoring import RISK_APPETITES, recommend_funds
from navloom.errors import ConfigurationError, NavloomError
from navloom.jobs import (
    clean,
    convert,
    dashboard,
    expenses,
    explore,
    gate,
    ingest,
    investor_dimension,
    ledger,
    load,
    merge_feed,
    performance,
    refresh,
    refresh_nav,
    report,
    risk,
    score_backtest,
    statements,
)
from navloom.plans.catalog import named_queries
from navloom.session import build_session
from navloom.sources.csv_files import write_csv
from navloom.sources.datasets import DATASETS
from navloom.sources.warehouse import Warehouse
from navloom.streaming import drawdown_status, feed_ingest, sip_status, weekly_flows

STREAM_JOBS = {
    "feed-files": feed_ingest.FILES_JOB,
    "feed-table": feed_ingest.JOB,
    "weekly-flows": weekly_flows.JOB,
    "sip-status": sip_status.JOB,
    "drawdown-status": drawdown_status.JOB,
}

# Parameter names that named queries use for their output directories.
FOLDER_PARAMETERS = {"output_dir", "rejects_dir", "store_dir"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, show or save the resulting DataFrame, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    action, master, n_rows, save_dir = map(
        arguments.pop, ("action", "master", "rows", "save")
    )
    spark_conf = dict(arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("navloom").setLevel(logging.INFO)
    try:
        result = action(build_session(master, spark_conf), **arguments)
    except NavloomError as error:
        print(f"navloom: {error}", file=sys.stderr)
        return 1
    if save_dir:
        write_csv(result, save_dir)
    else:
        result.show(n_rows, truncate=100)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser.

    Each subcommand's arguments match the parameters of its ``action``, excluding the SparkSession.
    """
    parser = argparse.ArgumentParser(
        prog="navloom", description="Mutual-fund analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="how many result rows to show"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="write the result as CSV to this new folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[..., DataFrame], *arg_names: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=inspect.getdoc(action),
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(action=action)
        for arg_name in arg_names:
            command.add_argument(arg_name)
        return command

    add_command("refresh", refresh.run, "raw_dir", "output_dir")
    command = add_command("gate", gate.run, "delivery_path", "output_dir")
    command.add_argument("--dataset", choices=[dataset.name for dataset in DATASETS])
    command.add_argument(
        "--strict", action="store_true", help="load nothing if a file is broken"
    )
    command = add_command("ingest", ingest.run, "delivery_dir", "output_dir")
    command.add_argument("--dataset", choices=[dataset.name for dataset in DATASETS])
    command = add_command("clean", clean.run, "raw_dir", "cleaned_dir")
    command.add_argument(
        "--max-plain-rows", type=int, help="compress the datasets with more rows"
    )
    command = add_command("load", load.run, "cleaned_dir", "warehouse_dir")
    command.add_argument(
        "--database", help="also enter the tables in this catalog database"
    )
    add_command("explore", explore.run, "cleaned_dir", "output_dir")
    command = add_command("performance", performance.run, "cleaned_dir", "output_dir")
    command.add_argument(
        "--risk-free", type=float, help="annual risk-free rate, such as 0.065"
    )
    add_command("risk", risk.run, "warehouse_dir", "output_dir")
    add_command("report", report.run, "warehouse_dir", "output_dir")
    add_command("dashboard", dashboard.run, "warehouse_dir", "output_dir")
    add_command("statements", statements.run, "warehouse_dir", "output_dir")
    add_command("ledger", ledger.run, "warehouse_dir", "output_dir")
    add_command("expenses", expenses.run, "warehouse_dir", "output_dir")
    add_command("score-backtest", score_backtest.run, "warehouse_dir", "output_dir")

    add_command(
        "merge-feed", merge_feed.run, "feed_path", "warehouse_dir", "output_dir"
    )
    add_command(
        "refresh-nav", refresh_nav.run, "delivery_path", "funds_path", "store_dir"
    )
    add_command(
        "investor-dimension",
        investor_dimension.run,
        "feed_path",
        "funds_path",
        "store_dir",
    )
    command = add_command(
        "stream", run_stream, "source_path", "funds_path", "store_dir"
    )
    command.add_argument("--job", choices=STREAM_JOBS, required=True)
    command.add_argument(
        "--interval", help="keep polling this often, such as '1 minute'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    add_command("describe", describe, "warehouse_dir")
    add_command("sql", run_sql, "warehouse_dir", "statement")
    command = add_command("recommend", recommend, "warehouse_dir")
    command.add_argument("appetite", choices=RISK_APPETITES)
    command.add_argument("--top-n", type=int, help="how many funds to list")
    command = add_command("fund-ledger", ledger.look_up, "warehouse_dir", "amfi_code")
    for date_arg in ("first_day", "last_day"):
        command.add_argument(date_arg, type=date.fromisoformat)
    add_command("convert", convert.run, "raw_dir", "data_dir")
    add_command("queries", list_queries)
    command = add_command("query", run_query, "data_dir")
    command.add_argument("name", choices=named_queries(), metavar="name")
    command.add_argument(
        "--output-dir", help="where a query keeps rejected rows or its store"
    )
    return parser


def run_stream(spark: SparkSession, job: str, **arguments: object) -> DataFrame:
    """Run a streaming job until all available data is processed, or indefinitely."""
    return STREAM_JOBS[job].run(spark, **arguments)


def describe(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the tables and columns of a warehouse."""
    tables = Warehouse(spark, warehouse_dir).tables().star_schema()
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    return spark.createDataFrame(
        columns, "table_name string, column_name string, data_type string"
    )


def run_sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    Warehouse(spark, warehouse_dir).create_views()
    return spark.sql(statement)


def recommend(spark: SparkSession, warehouse_dir: str, **wishes: object) -> DataFrame:
    """Recommend the funds with the highest source-reported Sharpe ratio for a risk appetite."""
    tables = Warehouse(spark, warehouse_dir).tables()
    return recommend_funds(tables.funds, tables.performance, **wishes)


def list_queries(spark: SparkSession) -> DataFrame:
    """List the named queries and their descriptions."""
    summaries = [
        (name, _docstring_summary(query)) for name, query in named_queries().items()
    ]
    return spark.createDataFrame(sorted(summaries), "name string, purpose string")


def run_query(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query on a directory of raw Parquet tables."""
    query = named_queries()[name]
    dir_params = FOLDER_PARAMETERS.intersection(inspect.signature(query).parameters)
    if output_dir and not dir_params:
        raise ConfigurationError(f"{name} stores nothing; use --save for its result.")
    return query(spark, data_dir, **dict.fromkeys(dir_params, output_dir))


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]
