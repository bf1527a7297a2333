"""Command-line interface. See ``python -m musterbook --help``."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from musterbook.catalog import discover_queries
from musterbook.config import DEFAULT_FEEDS, FeedConfig
from musterbook.plans import daily
from musterbook.plans.ingest.adoption import import_table
from musterbook.plans.report.master import publish_report
from musterbook.session import build_session
from musterbook.sources import landing
from musterbook.sources.external import scan_table
from musterbook.sources.warehouse import Warehouse, namespaces_for

_TABLE_HELP = "a Parquet path, a path ending in .csv, or the name of a catalog table"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    options.run(options)


def _ingest(options: argparse.Namespace) -> None:
    """Load new and changed exports, and rebuild the silver tables."""
    warehouse = _open_warehouse(options)
    manifest_df = landing.file_manifest(
        landing.landing_folders(warehouse.spark, options.landing)
    )
    outcomes_df = daily.ingest_to_silver(
        warehouse, manifest_df, landing.Landing().fetch, options.run_time
    )
    outcomes_df.groupBy("outcome").count().show()


def _report(options: argparse.Namespace) -> None:
    """Publish the status report from the silver tables."""
    warehouse = _open_warehouse(options)
    directory_df = scan_table(warehouse.spark, options.directory)
    report_df = publish_report(
        warehouse, directory_df, options.report_day or options.run_time.date()
    )
    report_df.groupBy("overall_status").count().show()
    print(
        f"The report is {warehouse.report.catalog_name}, stored in {warehouse.report.path()}"
    )


def _refresh(options: argparse.Namespace) -> None:
    """Run the whole daily job: ingest, then report."""
    _ingest(options)
    _report(options)


def _import_table(options: argparse.Namespace) -> None:
    """Import an existing table or a bulk extract into a bronze table."""
    warehouse = _open_warehouse(options)
    n_rows = import_table(
        warehouse,
        options.table,
        scan_table(warehouse.spark, options.source),
        options.source_folder,
    )
    print(f"{options.table} now has {n_rows} row(s)")


def _publish(options: argparse.Namespace) -> None:
    """Re-register the stored tables in the catalog without loading data."""
    print(*_open_warehouse(options).publish(), sep="\n")


def _list_superseded(options: argparse.Namespace) -> None:
    """List the folders of old table versions, for a retention job to remove."""
    for folder in _open_warehouse(options).superseded(options.keep):
        print(folder)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables."""
    result_df = discover_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    feeds = (
        FeedConfig.from_settings(json.loads(options.feeds.read_text("utf-8")))
        if options.feeds
        else DEFAULT_FEEDS
    )
    return Warehouse.at(
        build_session(),
        options.warehouse,
        feeds,
        namespaces_for(options.namespace_prefix),
    )


def _build_parser() -> argparse.ArgumentParser:
    base_args, ingest_args, report_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    base_args.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds the tables and the ledger",
    )
    base_args.add_argument(
        "--feeds",
        type=Path,
        help="a JSON file with routes and columns other than the defaults",
    )
    base_args.add_argument(
        "--namespace-prefix",
        default="muster_",
        help="put before each layer's name in the catalog",
    )
    now = dt.datetime.now(dt.timezone.utc)
    base_args.add_argument(
        "--run-time",
        type=dt.datetime.fromisoformat,
        default=now,
        help="the clock; now by default",
    )
    ingest_args.add_argument(
        "--landing",
        required=True,
        nargs="+",
        help="the offices' folders, as absolute locations",
    )
    report_args.add_argument(
        "--directory", required=True, help=f"the directory's accounts: {_TABLE_HELP}"
    )
    report_args.add_argument(
        "--report-day",
        type=dt.date.fromisoformat,
        help="the day of the run time by default",
    )

    parser = argparse.ArgumentParser(prog="musterbook", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, base_args, ingest_args, report_args)
    add_command("ingest", _ingest, base_args, ingest_args)
    add_command("report", _report, base_args, report_args)
    adopt_cmd = add_command("adopt", _import_table, base_args)
    adopt_cmd.add_argument("table", help="the bronze table")
    adopt_cmd.add_argument("source", help=_TABLE_HELP)
    adopt_cmd.add_argument(
        "--source-folder",
        help="the folder that the rows belong to, unless they say so themselves",
    )
    add_command("publish", _publish, base_args)
    superseded_cmd = add_command("superseded", _list_superseded, base_args)
    superseded_cmd.add_argument(
        "--keep", type=int, default=2, help="the number of newest versions to leave out"
    )
    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query_cmd.add_argument("--data", required=True, help="the folder of input tables")
    query_cmd.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    add_command("list", _list_queries)
    return parser
