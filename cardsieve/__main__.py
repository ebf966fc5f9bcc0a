"""Command-line interface. See ``python -m cardsieve --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import reporting
from cardsieve.plans.bank_sync import sync_bank_tables
from cardsieve.plans.feed_loads import load_feeds
from cardsieve.plans.nightly import run_nightly
from cardsieve.plans.provisioning import (
    stage_fact_repartition,
    open_warehouse,
    register_views,
    seed_watermarks,
    warehouse_tables,
)
from cardsieve.plans.upkeep import compact
from cardsieve.quality.deliveries import summarize_loads
from cardsieve.queries.catalog import all_queries
from cardsieve.session import build_session
from cardsieve.settings import Settings, load_settings
from cardsieve.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.command == "query":
        result_df = all_queries()[args.name](spark, args.data_dir)
    else:
        result_df = _run_command(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a warehouse command and return its result DataFrame, if any."""
    settings = load_settings(args.settings)
    settings = replace(settings, run_date=args.run_date or settings.run_date)
    warehouse = open_warehouse(spark, settings)
    start_version = warehouse.version
    match args.command:
        case "nightly":
            return summarize_loads(
                run_nightly(spark, settings), settings.feeds, after=start_version
            )
        case "setup":
            seed_watermarks(warehouse, settings)
            warehouse.publish(*stage_fact_repartition(warehouse))
        case "sync-bank":
            return (
                sync_bank_tables(warehouse, settings)
                .groupBy("entity", "action")
                .count()
            )
        case "load-feeds":
            load_feeds(warehouse, settings)
            return summarize_loads(warehouse, settings.feeds, after=start_version)
        case "report":
            reporting.report_pending(warehouse, settings)
        case "rebuild-report":
            reporting.rebuild_report(warehouse, settings)
        case "backfill":
            reporting.backfill_report(warehouse, settings, args.days or None)
        case "show":
            return warehouse.read(_get_table(settings, args.table), args.version)
        case "sql":
            register_views(warehouse, settings)
            return spark.sql(args.statement)
        case "compact":
            compact(warehouse, _get_table(settings, args.table))
        case "unused":
            for table in warehouse_tables(settings):
                for folder in warehouse.unused_folders(table):
                    print(folder)
    return None


def _get_table(settings: Settings, name: str) -> Table:
    tables = {
        settings.table_names.get(t.name, t.name): t for t in warehouse_tables(settings)
    }
    if name not in tables:
        raise SystemExit(
            f"unknown table {name}; the warehouse has {', '.join(sorted(tables))}"
        )
    return tables[name]


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    common_parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    job_parser.add_argument("settings", help="the TOML settings file")
    job_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="yyyy-mm-dd, by default today"
    )

    parser = argparse.ArgumentParser(
        "cardsieve", description="A card-fraud warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(name: str, help_text: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, parents=[job_parser], help=help_text, description=help_text
        )

    add_job(
        "nightly",
        "sync the bank, load the pending feeds, report fraud, archive the files",
    )
    add_job(
        "setup",
        "create the missing tables and watermarks, and partition an adopted fact",
    )
    add_job("sync-bank", "merge the bank's tables into their histories")
    add_job("load-feeds", "load the pending feed files")
    add_job("report", "run the rules for the loaded dates that have no report yet")
    add_job("rebuild-report", "replace the report by the hits among all transactions")
    backfill_parser = add_job(
        "backfill", "recreate the nightly reports of some days, or of all"
    )
    backfill_parser.add_argument("days", nargs="*", type=date.fromisoformat)
    show_parser = add_job("show", "print or export a table")
    show_parser.add_argument("table")
    show_parser.add_argument(
        "--version", type=int, help="as it stood at this warehouse version"
    )
    add_job("sql", "query the tables with Spark SQL").add_argument("statement")
    add_job("compact", "rewrite a table into few large files").add_argument("table")
    add_job("unused", "list the folders that no current table uses")
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="a folder of <table>.parquet inputs")
    subparsers.add_parser("queries", help="list the ready-made queries")
    return parser


if __name__ == "__main__":
    main()
