"""Clean, encode, stream and report on stock trades."""

import argparse
import datetime
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradeloom import queries
from tradeloom.operators.filters import Selection
from tradeloom.operators.reports import union_reports
from tradeloom.plans.adhoc import RefusedQuery, SqlDesk
from tradeloom.plans.daily import DailyRun
from tradeloom.plans.questions import answer_questions
from tradeloom.plans.reporting import ReportRefresher, read_reports
from tradeloom.schemas import ONE_HOT_COLUMNS
from tradeloom.session import build_session
from tradeloom.sources.csv_files import prepare_for_csv, write_csv
from tradeloom.sources.stores import FolderStore, JdbcStore
from tradeloom.sources.tables import load_table, resolve_output_store


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    queries_by_name = {}
    for _, module_name, _ in pkgutil.iter_modules(queries.__path__):
        if module_name != "inputs":
            module = importlib.import_module(f"{queries.__name__}.{module_name}")
            functions = inspect.getmembers(module, inspect.isfunction)
            queries_by_name |= {
                name: f
                for name, f in functions
                if f.__module__ == module.__name__ and name[0] != "_"
            }
    return dict(sorted(queries_by_name.items()))


def _create_jdbc_store(
    spark: SparkSession, args: argparse.Namespace
) -> JdbcStore | None:
    if args.jdbc_url is None:
        return None
    return JdbcStore(
        spark,
        args.jdbc_url,
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {},
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = FolderStore(spark, args.data_dir)
    output = FolderStore(spark, args.output)
    fitted_groups = [
        group for group in ONE_HOT_COLUMNS if group not in args.standard_only
    ]
    run = DailyRun(
        source,
        output,
        _create_jdbc_store(spark, args),
        args.run_id,
        not args.keep_scale,
        fitted_groups=fitted_groups,
    )
    return union_reports(run.run())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    target = _create_jdbc_store(spark, args) or FolderStore(spark, args.output)
    refresher = ReportRefresher(spark, f"{args.output}/report_totals", target)
    refresher.apply(args.load_name, load_table(spark, args.data_dir, "encoded_trades"))
    return union_reports(read_reports(spark, target))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = available_queries()[args.name]
    selection = Selection(
        tuple(args.ticker),
        tuple(args.sector),
        tuple(args.account_type),
        args.start,
        args.end,
    )
    cli_options = {
        "output_dir": args.output,
        "selection": selection if selection != Selection() else None,
        "ids": args.id,
    }
    query_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    return query(spark, args.data_dir, **query_kwargs)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    encoded_df = load_table(spark, args.data_dir, "encoded_trades")
    output = resolve_output_store(spark, args.output, "answers")
    return SqlDesk(encoded_df, output.root).run(args.text).rows


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    encoded_df = load_table(spark, args.data_dir, "encoded_trades")
    output = resolve_output_store(spark, args.output, "answers")
    return answer_questions(encoded_df, {1: args.text}, output.root).select(
        "status", "answer"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, help_text: str, needs_output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "data_dir", help="folder of <table>.parquet or <table>.csv"
        )
        subparser.add_argument(
            "--output",
            required=needs_output,
            help="folder for the files that the job writes",
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new .csv or .parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show (default: 20)"
        )
        return subparser

    daily_parser = add_command(
        "daily", _daily, "run the whole daily job", needs_output=True
    )
    daily_parser.add_argument(
        "--run-id",
        help="starting again with the same id continues after the last finished stage",
    )
    daily_parser.add_argument(
        "--keep-scale",
        action="store_true",
        help="take no logarithms, however many outliers there are",
    )
    daily_parser.add_argument(
        "--standard-only",
        action="append",
        default=[],
        choices=ONE_HOT_COLUMNS,
        help="give this column no indicators but the standard ones; may be repeated",
    )

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "add a folder's encoded trades to the ten reports",
        needs_output=True,
    )
    refresh_parser.add_argument(
        "load_name", help="a load with a name that was applied before changes nothing"
    )

    for subparser in (daily_parser, refresh_parser):
        subparser.add_argument(
            "--jdbc-url",
            help="publish the tables in this database rather than in the output folder",
        )
        subparser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file with the user, password and other options",
        )

    query_parser = add_command("query", _query, "run a ready-made query")
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    for option in ("--ticker", "--sector", "--account-type"):
        query_parser.add_argument(
            option,
            action="append",
            default=[],
            help="select this value; may be repeated",
        )
    query_parser.add_argument(
        "--start", type=datetime.date.fromisoformat, help="first day to select"
    )
    query_parser.add_argument(
        "--end", type=datetime.date.fromisoformat, help="last day to select"
    )
    query_parser.add_argument(
        "--id",
        type=int,
        action="append",
        help="follow this transaction; may be repeated",
    )

    add_command(
        "sql", _sql, "run a query over full_stocks and export the result"
    ).add_argument("text")
    add_command(
        "ask", _ask, "answer a plain-English question and export the result"
    ).add_argument("text")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    try:
        result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, RefusedQuery) as error:
        raise SystemExit(str(error)) from None
    if args.save is None:
        result_df.show(args.rows, truncate=False)
    elif args.save.endswith(".csv"):
        write_csv(prepare_for_csv(result_df), args.save, mode="errorifexists")
    else:
        result_df.write.parquet(args.save)
    return 0
